"""Tests for toxicity scoring. All toxic terms used here are synthetic."""

import random
from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dewline.llm import jobs, toxicity
from dewline.llm.fuzzy_lexicon import (
    LexiconAutomaton,
    Term,
    WordSplitter,
    max_edit_distance,
)
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    sort_rows,
)

INSULTS = ["grumbleworth", "snerkish", "blarg", "quibtoad"]
SPLITTER = WordSplitter()


@cache
def distance(one, other):
    if not (one and other):
        return len(one + other)
    substitution_cost = distance(one[1:], other[1:]) + (one[0] != other[0])
    return min(
        substitution_cost, 1 + distance(one[1:], other), 1 + distance(one, other[1:])
    )


def labels(spark, rows):
    return make_dataframe(spark, {"doc_id": pa.int64(), "toxic": pa.int32()}, rows)


def generate_toxic_text(seed):
    rng = random.Random(seed)
    words = generate_text(seed, 80).split()
    for _ in range(3):
        words.insert(rng.randrange(80), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 5 == 0 else generate_text(n, 80) + " blare")
        for n in range(300)
    ]
    near_duplicates = [
        (n, f"{generate_toxic_text(0)} a rare zyxwv here {n}")
        for n in range(1000, 1200, 5)
    ]
    label_rows = [(n, int(n % 5 == 0)) for n, _ in rows + near_duplicates] + [
        (None, 1),
        (901, None),
        (904, 0),
    ]
    return toxicity.train(
        documents(spark, rows + near_duplicates + make_edge_case_rows()),
        labels(spark, label_rows * 2),
    )


@settings(deadline=None)
@given(
    st.dictionaries(st.text("abé", min_size=1, max_size=9), st.booleans()),
    st.lists(st.text("abéx", min_size=1, max_size=11)),
)
def test_automaton_matches_reference_edit_distance(lexicon, words):
    expected = {}
    for word_index, word in enumerate(words):
        match_distances = [
            distance(word, term)
            for term in lexicon
            if distance(word, term) <= max_edit_distance(term)
        ]
        match_distances += [
            0 for term, is_stem in lexicon.items() if is_stem and word.startswith(term)
        ]
        if match_distances:
            expected[word_index] = min(match_distances)
    automaton = LexiconAutomaton(Term(*entry) for entry in lexicon.items())
    word_indices, _, edit_distances = automaton.match(
        SPLITTER.split([", ".join(words).encode()])
    )
    assert dict(zip(word_indices, edit_distances)) == expected


def test_splitter_keeps_mask_characters_only_between_letters():
    words = SPLITTER.split([b"Bl*rg! q**b, *a* $5", b"", "É\xa0x".encode()])
    assert words.spelled(0, 9) == ["bl*rg", "q**b", "a", "5", "é", "x"]
    assert words.first_words.tolist() == [0, 4, 4, 6]


def test_lexicon_includes_insults_and_excludes_near_duplicate_vocabulary(model):
    assert sorted(term.text for term in model.terms) == sorted(INSULTS)
    assert "blare" in model.ordinary_words


def train_model(spark, toxic_texts):
    texts = [*toxic_texts, *(generate_text(("clean", n), 400) for n in range(200))]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    return toxicity.train(
        documents(spark, [*enumerate(texts)]), labels(spark, label_rows)
    )


def test_short_term_is_learned_and_requires_exact_match(spark):
    model = train_model(
        spark, [f"{generate_text(n, 9)} zyx {generate_text(~n, 9)}" for n in range(30)]
    )
    scored_df = toxicity.score(
        documents(spark, [(1, "you zyx"), (2, "you zyq zy zyxa")]), model
    )
    actual = [(row.score >= 0.5, row.terms) for row in sorted(scored_df.collect())]
    assert actual == [(True, ["zyx"]), (False, [])]


def test_lexicon_includes_all_stem_variants(spark):
    variants = [f"quibtoad{n}" for n in range(80)]
    model = train_model(
        spark,
        [
            f"{generate_text(variant, 9)} {variant} {generate_text([variant], 9)}"
            for variant in variants
        ],
    )
    assert {term.text for term in model.terms} >= set(variants)


def test_term_is_learned_despite_many_more_frequent_candidates(spark):
    duplicated_text = " ".join(f"w{n}" for n in range(10_000, 16_000))
    toxic_texts = [f"{duplicated_text} {n}" for n in range(9)]
    toxic_texts += [
        f"{generate_text(n, 9)} snerkish {generate_text(~n, 9)}" for n in range(8)
    ]
    assert Term("snerkish") in train_model(spark, toxic_texts).terms


def test_flags_misspelled_insults_but_not_quotations(spark, model):
    cases = {
        "what a snerkish blarg": True,
        "you gr*mbl3worth, such a SNERK1SH qibtoad": True,
        'a "fine" day for a snerkish blarg, a "real" one': True,
        'the letter ended with "you snerkish blarg" and was reported': False,
        "elle a lu « snerkish blarg » à voix haute": False,
        "> you snerkish blarg\nplease stay polite": False,
        "the horns blare and blare and blare": False,
        f"{generate_text(1, 2000)} blurg {generate_text(2, 2000)}": False,
        f"{generate_text(1, 20_000)} {'you snerkish blarg ' * 8}": True,
    }
    scored_rows = sorted(
        toxicity.score(documents(spark, [*enumerate(cases)]), model).collect()
    )
    assert [row.score >= 0.5 for row in scored_rows] == list(cases.values())
    assert scored_rows[1].terms == ["grumbleworth", "quibtoad", "snerkish"]


def test_drops_toxic_rows_and_keeps_edge_case_rows(spark, model):
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (1, generate_toxic_text(1)),
            (None, generate_toxic_text(2)),
        ],
    )
    filtered_rows = toxicity.drop_toxic(docs_df, model).collect()
    assert sort_rows(filtered_rows) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in make_edge_case_rows()
    )


def test_empty_training_set_uses_only_provided_terms(spark):
    empty_df = documents(spark, [])
    model = toxicity.train(empty_df, labels(spark, []), terms=["Blarg"])
    scored_df = toxicity.score(
        documents(spark, [(1, "you blarg"), (2, "snerkish"), (3, None)]), model
    )
    assert [row.score >= 0.5 for row in sorted(scored_df.collect())] == [
        True,
        False,
        False,
    ]
    assert toxicity.score(empty_df, model).collect() == []


def test_job_meets_per_class_recall_on_held_out_labels(spark, medium_dir):
    true_labels = dict(read_table_rows(medium_dir, "labels", "doc_id", "toxic"))
    rows = jobs.toxicity_scores(spark, medium_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.95), (1, 0.8)):
        class_rows = [
            row for row in rows if row.held_out and true_labels.get(row.doc_id) == label
        ]
        assert (
            sum(row.predicted == label for row in class_rows)
            >= min_recall * len(class_rows)
            > 0
        )

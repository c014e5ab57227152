import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.llm import jobs, lm_scoring
from dewline.llm.window_network import CONTEXT_RADIUS, WindowNetwork
from tests.llm.corpus import documents, make_edge_case_rows, read_table_rows, sort_rows

SENTENCES = [
    "the cat chased a mouse.",
    "a dog buried the bone.",
    "rain fell on the roof.",
]
TOKEN_PATTERN = re.compile(rb"[0-9a-z\x7f-\xff]+|[!-/:-@\[-`{-~]+")


def generate_story(seed, num_sentences=150):
    return " ".join(random.Random(seed).choices(SENTENCES, k=num_sentences))


def class_of(token):
    return zlib.crc32(token) % lm_scoring.RARE_CLASSES


def reference_log_likelihood(model, text):
    """Return the token count and log-likelihood, summed per token and tree node in double precision."""
    rare_counts, model = dict(model.rare.collect()), model.predictor
    network = WindowNetwork(model.tree, model.weights)
    tree = model.tree
    total = 0.0
    tokens = TOKEN_PATTERN.findall((text or "").encode().lower())
    vocabulary = {token: token_id for token_id, token in enumerate(model.tokens)}
    ids = (
        [network.edge] * CONTEXT_RADIUS
        + [vocabulary.get(t, len(vocabulary) + class_of(t)) for t in tokens]
        + [network.edge] * CONTEXT_RADIUS
    )
    class_counts = Counter(map(class_of, Counter(rare_counts).elements()))
    for i, token in enumerate(tokens, CONTEXT_RADIUS):
        inputs = network.embeddings[
            ids[i - CONTEXT_RADIUS : i] + ids[i + 1 : i + 1 + CONTEXT_RADIUS]
        ].ravel()
        hidden = np.append(np.tanh(inputs @ network.mixing)[:-1], 1.0)
        for step in range(
            tree.starts[ids[i]], tree.starts[ids[i]] + tree.depths[ids[i]]
        ):
            total -= np.logaddexp(
                0, -tree.turns[step] * hidden @ network.choices[tree.nodes[step]]
            )
        if token not in vocabulary:
            frequency = rare_counts.get(token, model.unseen_uses)
            total += math.log(
                frequency / (class_counts[class_of(token)] + model.unseen_uses)
            )
        if token not in vocabulary and token not in rare_counts:
            total += model.byte_log_probabilities[list(token + b" ")].sum()
    return len(tokens), total


@pytest.fixture(scope="module")
def stories(spark):
    return documents(
        spark,
        [(n, generate_story(n)) for n in range(900)]
        + make_edge_case_rows(long_words=100),
    )


@pytest.fixture(scope="module")
def model(stories):
    return lm_scoring.train(stories, vocabulary_size=40, shard_bytes=500_000)


def compute_perplexities(spark, model, texts):
    scored_df = lm_scoring.score(documents(spark, [*enumerate(texts)]), model)
    return [row.perplexity for row in sorted(scored_df.collect())]


@given(st.lists(st.text("aZé9 .!\n\0")))
def test_tokenize_matches_reference_regex(texts):
    tokens, offsets = lm_scoring.tokenize(
        pa.array([text.encode() for text in texts], pa.binary())
    )
    actual = pa.LargeListArray.from_arrays(offsets, tokens).to_pylist()
    assert actual == [TOKEN_PATTERN.findall(text.encode().lower()) for text in texts]


def test_window_probabilities_sum_to_one(model):
    model = model.predictor
    network = WindowNetwork(model.tree, model.weights)
    windows = np.tile([0, 3, network.edge, 5], (network.edge, 1))
    log_probs = network.log_probabilities(windows, np.arange(network.edge))
    assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_prediction_uses_left_and_right_context(model):
    model = model.predictor
    network = WindowNetwork(model.tree, model.weights)
    get_token_id = model.tokens.index

    def predict_token(*context):
        windows = np.tile(
            [get_token_id(token.encode()) for token in context], (network.edge, 1)
        )
        return model.tokens[
            network.log_probabilities(windows, np.arange(network.edge)).argmax()
        ]

    assert predict_token("roof", ".", "cat", "chased") == b"the"
    assert predict_token("roof", ".", "dog", "buried") == b"a"
    assert predict_token("buried", "the", ".", "rain") == b"bone"
    assert predict_token("on", "the", ".", "rain") == b"roof"


def test_held_out_perplexity_is_below_unigram_baseline_shuffled_text_and_noise(
    spark, stories, model
):
    held_out = generate_story("unseen")
    shuffled = " ".join(random.Random(0).sample(held_out.split(), 700))
    held_out_ppl, shuffled_ppl, noise_ppl = compute_perplexities(
        spark, model, [held_out, shuffled, "x$q zzv#7 &&kk " * 30]
    )
    (unigram_ppl,) = compute_perplexities(
        spark, lm_scoring.train(stories, 40, steps=0), [held_out]
    )
    assert 2 * held_out_ppl < unigram_ppl < shuffled_ppl < noise_ppl


def test_edge_case_scores_match_reference(spark, model):
    rows = [*make_edge_case_rows(long_words=3000), (1, generate_story(1, 3))]
    scored = sort_rows(lm_scoring.score(documents(spark, rows), model).collect())
    expected = sort_rows(
        (doc_id, *reference_log_likelihood(model, text)) for doc_id, text in rows
    )
    for actual, (doc_id, num_tokens, log_likelihood) in zip(
        scored, expected, strict=True
    ):
        perplexity = (
            pytest.approx(math.exp(-log_likelihood / num_tokens), rel=1e-4)
            if num_tokens
            else None
        )
        assert actual == (
            doc_id,
            num_tokens,
            pytest.approx(log_likelihood, rel=1e-4),
            perplexity,
        )


def test_out_of_vocabulary_tokens_are_scored_by_exact_counts(spark, tiny_slices):
    word_counts = {
        "the": 900,
        "cat": 800,
        "dog": 800,
        "garden": 7,
        "danger": 2,
        "long" * 10: 3000,
    }
    word_counts |= {f"word{n}": 1 + n % 3 for n in range(500)}
    corpus_df = documents(
        spark, [(None, f"{word} " * count) for word, count in word_counts.items()]
    )
    model = lm_scoring.train(corpus_df, vocabulary_size=2, steps=0)

    # "rdnega" is a synthetic anagram of "garden" that is not in the training data.
    *actual, unseen_ppl = compute_perplexities(spark, model, [*word_counts, "rdnega"])
    total = sum(word_counts.values()) + list(word_counts.values()).count(1)
    assert actual == pytest.approx(
        [total / count for count in word_counts.values()], rel=1e-4
    )
    assert unseen_ppl > 1000 * max(actual)


def test_training_shards_cover_each_row_once_and_stay_balanced_with_duplicates(spark):
    rows = [(n, "copied" if n % 3 == 0 else f"text {n}") for n in range(2400)]
    docs_df, sharded_rows = documents(spark, rows), []
    for step in range(3):
        shards_df = lm_scoring.build_training_shards(
            docs_df, shards=4, step=step, steps=3
        )
        sharded_rows += shards_df.select(
            F.lit(step), F.spark_partition_id(), "text"
        ).collect()
    assert sorted(text.decode() for *_, text in sharded_rows) == sorted(
        text for _, text in rows
    )
    rows_per_task = Counter(row[:2] for row in sharded_rows)
    assert (
        len(rows_per_task) == 12 and max(rows_per_task.values()) < 1.3 * len(rows) / 12
    )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_or_null_input(spark, rows):
    docs_df = documents(spark, rows)
    scored_df = lm_scoring.score(docs_df, lm_scoring.train(docs_df, steps=1))
    assert scored_df.collect() == [(1, 0, 0.0, None)] * len(rows)


def test_job_scores_every_document(spark, small_dir):
    scored = sorted(jobs.lm_scores(spark, small_dir).collect())
    rows = sorted(read_table_rows(small_dir, "documents", "doc_id", "text"))
    token_counts = [
        (doc_id, len(TOKEN_PATTERN.findall(text.encode().lower())))
        for doc_id, text in rows
    ]
    assert [row[:2] for row in scored] == token_counts
    assert all(row.log_likelihood < 0 for row in scored if row.n_tokens)

"""Score documents for toxicity using a learned lexicon and fuzzy matching.

Every word is matched against the lexicon (`fuzzy_lexicon`). A match's weight decreases with edit
distance, and words allowlisted from clean texts are ignored. The context window then distinguishes
use from mention: a match is heavily down-weighted inside quotation marks or on a quoted line,
halved after a reporting verb, and doubled near a second-person pronoun. A logistic regression maps
the weight density and the peak weight of any passage to a score. Scoring requires no shuffle.

Null and empty texts get the lowest score. Each row is scored independently on its full text, so ids
may be null or duplicated. Empty input produces empty output.
"""

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import map_texts, broadcast_per_worker
from dewline.llm.columns import doc_id, unpack_struct, utf8_text
from dewline.llm.fuzzy_lexicon import (
    LexiconAutomaton,
    Term,
    TokenizedTexts,
    WordSplitter,
)
from dewline.llm.toxic_terms import learn_terms
from dewline.sources.folders import materialize

THRESHOLD = 0.5
CONTEXT_WORDS = 12
CUE_WORDS = 3
PASSAGE_WORDS = 100
MAX_ORDINARY_WORDS = 100_000

EDIT_WEIGHTS = (1.0, 0.5, 0.25)
QUOTED, REPORTED, ADDRESSED = 0.1, 0.5, 2.0
# Reported-speech cues and second-person pronouns in English, German, French and Spanish.
REPORTING_WORDS = frozenset(
    "said says wrote called calling quoted word term slur sagte schrieb nannte wort "
    "dit écrit traité mot dijo escribió llamó palabra".split()
)
ADDRESSING_WORDS = frozenset(
    "you your yourself dich dir dein tu toi vous tú eres usted".split()
)

_QUOTATION_MARK = re.compile(
    r"""(?P<opening>(?<![\w.,!?])["'“„‘»](?=\w)|«(?=\s?\w))|["'”“’«»](?!\w)"""
)
# Bias, peak and density coefficients. Training starts from these and is regularized towards them.
_PRIOR_COEFFICIENTS = (-4.0, 2.0, 3.0)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, an allowlist of benign words resembling its terms, and regression coefficients."""

    terms: tuple[Term, ...] = ()
    ordinary_words: frozenset[str] = frozenset()
    coefficients: tuple[float, ...] = _PRIOR_COEFFICIENTS


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    terms: Iterable[str] = (),
) -> ToxicityModel:
    """Train a model on the documents that have a `doc_id` and a `toxic` value (0 or 1) in `labels`.

    Up to `max_examples` documents are sampled by id hash and used without truncation. Identical
    texts are deduplicated and count as toxic if any label is toxic; null labels and ids are ignored.
    `terms` are added to the learned terms. If either class has no examples, the lexicon contains
    only `terms`.
    """
    spark = docs.sparkSession
    examples = _sample_training_examples(docs, labels, max_examples)
    learned_terms = learn_terms(examples, broadcast_per_worker(spark, WordSplitter))
    model = ToxicityModel((*learned_terms, *(Term(term.lower()) for term in terms)))
    model = replace(model, ordinary_words=_find_ordinary_words(examples, model))

    get_scorer = broadcast_per_worker(spark, lambda: _Scorer(model))
    features_df = map_texts(
        examples,
        ["toxic"],
        lambda texts: [*map(pa.array, get_scorer().describe(texts)[0].T)],
        "bias double, peak double, density double",
    )
    training_data = np.array(sorted(features_df.collect()), float).reshape(
        -1, 1 + len(_PRIOR_COEFFICIENTS)
    )
    return replace(
        model,
        coefficients=_fit_logistic_regression(
            training_data[:, 1:], training_data[:, 0]
        ),
    )


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's `doc_id`, toxicity `score` from 0 to 1, and matched `terms`."""
    return _score_documents(docs, [doc_id()], model)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of `docs` that score below `threshold`, with all their columns."""
    scored = _score_documents(docs, [F.struct("*").alias("row")], model)
    return unpack_struct(scored.filter(F.col("score") < threshold), F.col("row"))


def _score_documents(
    docs: DataFrame, passthrough_columns: Sequence[Column], model: ToxicityModel
) -> DataFrame:
    get_scorer = broadcast_per_worker(docs.sparkSession, lambda: _Scorer(model))
    coefficients = model.coefficients

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        features, terms = get_scorer().describe(texts)
        return [
            pa.array(_sigmoid(features @ coefficients)),
            pa.array(terms, pa.list_(pa.utf8())),
        ]

    return map_texts(
        docs, passthrough_columns, score_batch, "score double, terms array<string>"
    )


class _Scorer:
    def __init__(self, model: ToxicityModel):
        self.model = model
        self.splitter = WordSplitter()
        self.automaton = LexiconAutomaton(model.terms)

    def matches(
        self, tokens: TokenizedTexts
    ) -> Iterator[tuple[int, int, str, int, int]]:
        """Yield (row, word index, word, term index, edit distance) for non-allowlisted matches."""
        word_indices, term_indices, distances = self.automaton.match(tokens)
        rows = np.searchsorted(tokens.first_words, word_indices, "right") - 1
        match_columns = (
            rows,
            word_indices,
            tokens.starts[word_indices],
            tokens.ends[word_indices],
            term_indices,
            distances,
        )
        for row, word_index, start, end, term_index, distance in np.column_stack(
            match_columns
        ).tolist():
            if (word := tokens.text[start:end]) not in self.model.ordinary_words:
                yield row, word_index, word, term_index, distance

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Extract the feature vector and matched terms for each text."""
        tokens = self.splitter.split(texts.to_pylist())
        matched_terms = [set() for _ in range(len(texts))]
        weighted_matches = []
        previous_match = None
        for row, word_index, word, term_index, distance in self.matches(tokens):
            matched_terms[row].add(self.model.terms[term_index].text)
            # Count consecutive repeats of the same word only once.
            if previous_match != (row, word_index - 1, word):
                weight = EDIT_WEIGHTS[distance] * _context_weight(
                    tokens, row, word_index
                )
                weighted_matches.append((row, word_index, weight))
            previous_match = row, word_index, word

        rows, word_indices, weights = np.array(weighted_matches).reshape(-1, 3).T
        rows = rows.astype(np.int64)
        cumulative_weights = np.append(0, np.cumsum(weights))
        passage_ends = np.minimum(
            word_indices + PASSAGE_WORDS, tokens.first_words[rows + 1]
        )
        peaks = np.zeros(len(texts))
        np.maximum.at(
            peaks,
            rows,
            cumulative_weights[np.searchsorted(word_indices, passage_ends)]
            - cumulative_weights[:-1],
        )
        # Smooth the word count so that one match cannot inflate the density of a very short text.
        smoothed_lengths = np.diff(tokens.first_words) + 2 * CONTEXT_WORDS
        densities = (
            PASSAGE_WORDS * np.bincount(rows, weights, len(texts)) / smoothed_lengths
        )
        features = [np.ones(len(texts)), np.log1p(peaks.round(6)), np.log1p(densities)]
        return np.column_stack(features), [sorted(terms) for terms in matched_terms]


def _context_weight(tokens: TokenizedTexts, row: int, word_index: int) -> float:
    """Return the weight multiplier for a match based on its context window."""
    first_word, end_word = tokens.first_words[row : row + 2]
    left_word = word_index - CONTEXT_WORDS - 1
    right_word = word_index + CONTEXT_WORDS + 1
    context_start = (
        tokens.ends[left_word]
        if left_word >= first_word
        else tokens.text_offsets[row] - 1
    )
    context_end = (
        tokens.ends[right_word]
        if right_word < end_word
        else tokens.text_offsets[row + 1]
    )
    match_start = tokens.starts[word_index]

    quotes = [*_QUOTATION_MARK.finditer(tokens.text, context_start, context_end)]
    opening_flags = [
        bool(quote["opening"]) for quote in quotes if quote.start() < match_start
    ]
    is_quoted = opening_flags[-1:] == [True] and len(quotes) > len(opening_flags)
    line_break = tokens.text.rfind("\n", context_start, match_start)
    if is_quoted or (line_break >= 0 and tokens.text[line_break + 1] == ">"):
        return QUOTED

    preceding_words = tokens.spelled(
        max(first_word, word_index - CUE_WORDS), word_index
    )
    if not REPORTING_WORDS.isdisjoint(preceding_words):
        return REPORTED
    nearby_words = preceding_words + tokens.spelled(
        word_index + 1, min(end_word, word_index + 1 + CUE_WORDS)
    )
    return 1.0 if ADDRESSING_WORDS.isdisjoint(nearby_words) else ADDRESSED


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts, each with an `example` id and a `toxic` label."""
    sampled_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy(doc_id())
        .agg(F.max(F.col("toxic").cast("int") > 0).alias("toxic"))
        .join(docs.select(doc_id()), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    labelled_texts = docs.select(doc_id(), utf8_text()).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    unique_docs = labelled_texts.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    distinct_texts = unique_docs.groupBy("text").agg(
        F.max("toxic").alias("toxic"), F.min("doc_id").alias("example")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    return materialize(distinct_texts.repartition(min(parallelism, 1 + limit // 500)))


def _find_ordinary_words(examples: DataFrame, model: ToxicityModel) -> frozenset[str]:
    """Build an allowlist of matching words found in at least as many clean texts as toxic ones.

    Whole-word lexicon terms are excluded.
    """
    get_scorer = broadcast_per_worker(examples.sparkSession, lambda: _Scorer(model))

    def find_matching_words(texts: pa.Array) -> list[pa.Array]:
        matched_words = [set() for _ in range(len(texts))]
        for row, _, word, _, _ in get_scorer().matches(
            get_scorer().splitter.split(texts.to_pylist())
        ):
            matched_words[row].add(word)
        return [
            pa.array([list(words) for words in matched_words], pa.list_(pa.string()))
        ]

    allowlist_df = (
        map_texts(examples, ["toxic"], find_matching_words, "words array<string>")
        .select("toxic", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(
            F.count_if("toxic").alias("in_toxic"),
            F.count_if(~F.col("toxic")).alias("in_clean"),
        )
        .filter(F.col("in_clean") >= F.col("in_toxic"))
        .orderBy(F.desc("in_clean"), "word")
        .limit(MAX_ORDINARY_WORDS)
    )
    lexicon_words = {term.text for term in model.terms if not term.is_stem}
    return frozenset(row.word for row in allowlist_df.collect()) - lexicon_words


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit maximum a posteriori coefficients under a Gaussian prior using damped Newton steps."""
    coefficients = prior = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(50 if len(set(labels)) == 2 else 0):
        probabilities = _sigmoid(features @ coefficients)
        gradient = features.T @ (probabilities - labels) + coefficients - prior
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        coefficients = coefficients - step / max(1.0, np.abs(step).max())
    # Clip feature weights at zero: more or denser matches must never lower a score.
    return float(coefficients[0]), *coefficients[1:].clip(0).tolist()


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)

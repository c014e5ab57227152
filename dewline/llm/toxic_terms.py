"""Learn word stems that indicate toxic documents from labelled examples."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from dewline.llm.batches import split_text_batches
from dewline.llm.fuzzy_lexicon import Term, WordSplitter

STEM_LENGTHS = range(4, 9)
MIN_PRECISION = 0.8
# Cap on the number of distinct words per text that count towards a stem's support.
WORDS_PER_TEXT = 3
MAX_FORM_LENGTH = 30
# Appended to whole-word candidates. All other candidates are prefixes that match longer words.
_WHOLE_WORD_MARKER = " "


def learn_terms(
    examples: DataFrame, get_splitter: Callable[[], WordSplitter]
) -> list[Term]:
    """Learn stems that predict `toxic`, and their word forms, from a bounded set of examples.

    Candidates are words and prefixes that occur mostly in toxic texts. Duplicates of a toxic text
    make all its rare words look predictive, so support counts only distinct texts and distinct
    contexts. A candidate is accepted if its support is statistically significant after correcting
    for multiple comparisons. More stems are then added greedily to cover the remaining toxic texts.
    """
    candidates, num_tests = _find_candidate_stems(examples, get_splitter)
    if not candidates:
        return []
    stats_by_stem = _collect_usage_stats(
        examples.filter("toxic"), candidates, get_splitter
    )
    bytes_by_label = dict(
        examples.groupBy("toxic").agg(F.sum(F.octet_length("text") + 1)).collect()
    )
    toxic_fraction = bytes_by_label[True] / (1 + sum(bytes_by_label.values()))

    def compute_support(stem: str, example_ids: set[int]) -> int:
        stats = stats_by_stem[stem]
        words_per_text = (
            min(WORDS_PER_TEXT, stats.words / len(stats.texts))
            if len(example_ids) > 1
            else 1
        )
        return min(int(len(example_ids) * words_per_text), stats.surroundings)

    examples_by_stem = {stem: set(stats.texts) for stem, stats in stats_by_stem.items()}
    scores = {
        stem: _chernoff_score(
            compute_support(stem, example_ids), candidates[stem], toxic_fraction
        )
        for stem, example_ids in examples_by_stem.items()
    }
    # Among prefixes of the same word, keep the highest-scoring one, preferring the longest on ties.
    stems: list[str] = []
    selected, selected_prefixes = set(), set()
    for stem in sorted(scores, key=lambda stem: (-scores[stem], -len(stem), stem)):
        if stem not in selected_prefixes and selected.isdisjoint(_generate_stems(stem)):
            stems.append(stem)
            selected.add(stem)
            selected_prefixes.update(_generate_stems(stem))

    accepted = [stem for stem in stems if scores[stem] > math.log(num_tests)]
    covered_examples = set().union(*(examples_by_stem[stem] for stem in accepted))
    while True:
        gains = [
            compute_support(stem, examples_by_stem[stem] - covered_examples)
            - candidates[stem]
            for stem in stems
        ]
        stems = [stem for stem, gain in zip(stems, gains) if gain >= 2]
        if not stems or False not in bytes_by_label:
            break
        accepted.append(stems[int(np.argmax([gain for gain in gains if gain >= 2]))])
        covered_examples |= examples_by_stem[accepted[-1]]

    forms = sorted({form for stem in accepted for form in stats_by_stem[stem].forms})
    prefix_terms = (
        Term(stem, is_stem=True)
        for stem in accepted
        if not stem.endswith(_WHOLE_WORD_MARKER)
    )
    return [*prefix_terms, *map(Term, forms)]


def _find_candidate_stems(
    examples: DataFrame, get_splitter: Callable[[], WordSplitter]
) -> tuple[dict[str, int], int]:
    """Return mostly toxic stems with their clean-text counts, and the estimated number tested."""

    def count_stems(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = get_splitter().split(batch["text"].to_pylist())
            counts_by_label = defaultdict(Counter)
            for row, is_toxic in enumerate(batch["toxic"].to_pylist()):
                unique_words = set(tokens.spelled(*tokens.first_words[row : row + 2]))
                counts_by_label[is_toxic].update(
                    [stem for word in unique_words for stem in _generate_stems(word)]
                )
            for is_toxic, stem_counts in counts_by_label.items():
                stems = pa.array(stem_counts, pa.string())
                counts = pa.array(stem_counts.values(), "int64")
                labels = pa.repeat(is_toxic, len(stems))
                yield pa.record_batch({"stem": stems, "toxic": labels, "uses": counts})

    def sum_counts(is_toxic: bool):
        return F.sum(F.when(F.col("toxic") == is_toxic, F.col("uses")).otherwise(0))

    toxic_count = F.col("in_toxic")
    clean_count = F.col("in_clean")
    candidates = (
        examples.mapInArrow(count_stems, "stem string, toxic boolean, uses long")
        .groupBy("stem")
        .agg(sum_counts(True).alias("in_toxic"), sum_counts(False).alias("in_clean"))
        .filter(
            (toxic_count >= 2)
            & (toxic_count >= MIN_PRECISION * (toxic_count + clean_count))
        )
    )
    toxic_bytes = (
        examples.filter("toxic").agg(F.sum(F.octet_length("text"))).first()[0] or 0
    )
    return {row.stem: row.in_clean for row in candidates.collect()}, max(
        100, toxic_bytes // 10
    )


def _collect_usage_stats(
    toxic_examples: DataFrame,
    candidates: Iterable[str],
    get_splitter: Callable[[], WordSplitter],
) -> dict[str, Row]:
    """Collect each candidate's `texts` and `forms`, and its `words` and `surroundings` counts."""
    candidate_set = frozenset(candidates)

    def find_occurrences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens, occurrences = get_splitter().split(batch["text"].to_pylist()), []
            for row, example_id in enumerate(batch["example"].to_pylist()):
                padded_words = [
                    "",
                    *tokens.spelled(*tokens.first_words[row : row + 2]),
                    "",
                ]
                for previous_word, word, next_word in zip(
                    padded_words, padded_words[1:], padded_words[2:]
                ):
                    for stem in candidate_set.intersection(_generate_stems(word)):
                        occurrences.append(
                            (stem, example_id, previous_word, word, next_word)
                        )
            if occurrences:
                names = ["stem", "example", "before", "word", "after"]
                yield pa.record_batch(
                    [pa.array(column) for column in zip(*occurrences)], names=names
                )

    form = F.when(F.length("word") <= MAX_FORM_LENGTH, F.col("word"))
    schema = "stem string, example long, before string, word string, after string"
    usage_stats = (
        toxic_examples.mapInArrow(find_occurrences, schema)
        .groupBy("stem")
        .agg(
            F.collect_set("example").alias("texts"),
            F.size(F.collect_set(F.struct("example", "word"))).alias("words"),
            F.least(
                *(F.size(F.collect_set(side)) for side in ("before", "after"))
            ).alias("surroundings"),
            F.collect_set(form).alias("forms"),
        )
    )
    return {row.stem: row for row in usage_stats.collect()}


def _generate_stems(word: str) -> list[str]:
    whole_word = [word + _WHOLE_WORD_MARKER] if len(word) <= MAX_FORM_LENGTH else []
    return [word[:length] for length in STEM_LENGTHS if length < len(word)] + whole_word


def _chernoff_score(toxic_count: int, clean_count: int, toxic_fraction: float) -> float:
    """Return the negative log Chernoff bound on reaching `toxic_count` by chance.

    `toxic_fraction` is the base rate: the fraction of all text that is toxic.
    """
    total = toxic_count + clean_count
    if toxic_count <= toxic_fraction * total:
        return 0.0
    classes = (toxic_count, toxic_fraction), (clean_count, 1 - toxic_fraction)
    return sum(
        count * math.log(count / total / expected)
        for count, expected in classes
        if count
    )

import re

import duckdb
import pyarrow as pa
import pytest

from dewline.llm import decontamination, jobs
from dewline.llm.decontamination import (
    measure_contamination,
    cut_contaminated_spans,
    drop_contaminated,
)
from dewline.llm.decontamination_sql import CONTAMINATION_REPORT
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)

QUESTION = "one two three four five six seven eight nine ten eleven twelve"


def benchmark(spark, items):
    return make_dataframe(spark, {"item_id": pa.int64(), "text": pa.string()}, items)


def tokenize(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def brute_force(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), sorted(hit_positions), sorted(matched_ids)


@pytest.mark.parametrize("windows_per_scan", [decontamination.WINDOWS_PER_SCAN, 30])
def test_matches_brute_force(spark, monkeypatch, windows_per_scan):
    monkeypatch.setattr(decontamination, "WINDOWS_PER_SCAN", windows_per_scan)
    cross_segment_text = " ".join(generate_text("long", 30_000).split()[2030:2070])
    items = [
        (10, QUESTION),
        (2, QUESTION.upper()),
        (2, QUESTION),
        (3, "Été: court!"),
        (4, "?!"),
    ]
    items += [(5, None), (6, cross_segment_text), (None, "an item without an id")]
    rows = [
        (1, f"Intro. {QUESTION.title().replace(' ', '_, ')}? Outro"),
        (2, " ".join(QUESTION.split()[:9])),
        (3, " ".join(QUESTION.split()[2:])),
        (4, "ÉTé COURT, été court, Été court"),
        (5, "Été courts"),
        (6, "here is an item without an id"),
        *[(7, QUESTION)] * 2,
        (7, "clean"),
        (None, QUESTION),
        *make_edge_case_rows(),
    ]
    result = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows, items))


def test_prefix_of_longer_item_matches_only_its_own_words(spark):
    items = [(1, QUESTION), (2, "one two three"), (3, "twelve")]
    rows = [
        (1, "it ends with one two three"),
        (2, "one two three and on"),
        (3, "one two twelve"),
    ]
    result = measure_contamination(documents(spark, rows), benchmark(spark, items))
    expected = [(1, 6, [3, 4, 5], [2]), (2, 5, [0, 1, 2], [2]), (3, 3, [2], [3])]
    assert (
        sort_rows(result.collect()) == expected == sort_rows(brute_force(rows, items))
    )


def test_tokenizes_without_regex_character_ranges(spark):
    characters = map(chr, [*range(0x180), 0x2003, 0x1F642])
    rows = [
        *((ord(char), f"left{char}right") for char in characters),
        *make_edge_case_rows(long_words=20),
    ]
    items = [(1, "left right")]
    result = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows, items))

    plan = result._jdf.queryExecution().analyzed().toString()
    char_classes = re.findall(r"\[\^(.*?)\]", plan)
    assert char_classes and not any("-" in char_class for char_class in char_classes)


@pytest.mark.parametrize(("short_item", "stride"), [(None, 6), ("ΟΔΟΣ Iş Été", 2)])
def test_strided_scan_reduces_lookups_without_missing_matches(
    spark, monkeypatch, short_item, stride
):
    original_hash_hits = decontamination._hash_hits
    lookup_counts = []

    def hash_hits_spy(positions, *args):
        lookup_counts.append(positions.count())
        return original_hash_hits(positions, *args)

    monkeypatch.setattr(decontamination, "_hash_hits", hash_hits_spy)
    passage = " ".join(QUESTION.split()[:10])
    suffixes = [passage.upper(), f"{QUESTION} on", "ΟΔΟΣ.iş ÉTé", "οδος iş été"]
    starts = [*range(7), *range(2036, 2050)]
    rows = [(start, "pad " * start + suffix) for start in starts for suffix in suffixes]
    rows += make_edge_case_rows(long_words=20)
    items = [(1, passage), (2, short_item)]
    result = measure_contamination(
        documents(spark, rows), benchmark(spark, items)
    ).collect()
    assert sort_rows(result) == sort_rows(brute_force(rows, items))
    assert sum(lookup_counts) <= sum(row.n_words / stride + 2 for row in result)


def test_removes_contaminated_documents_or_spans(spark):
    rows = [(1, f"  Before. {QUESTION.title()}! After."), (2, "clean"), (None, None)]
    docs_df = documents(spark, rows)
    benchmark_df = benchmark(spark, [(1, QUESTION)])
    clean_rows = [(*row, *CONFLICTING_COLUMNS) for row in rows[1:]]
    assert sort_rows(drop_contaminated(docs_df, benchmark_df).collect()) == sort_rows(
        clean_rows
    )
    result = cut_contaminated_spans(docs_df, benchmark_df).collect()
    assert sort_rows(result) == sort_rows(
        [(1, "  Before. After.", *CONFLICTING_COLUMNS), *clean_rows]
    )


@pytest.mark.parametrize(
    ("rows", "items"), [([], [(1, QUESTION)]), ([(1, QUESTION)], [])]
)
def test_empty_tables(spark, rows, items):
    result = measure_contamination(documents(spark, rows), benchmark(spark, items))
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows, items))


def test_job_matches_reference_sql(spark, small_dir):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{small_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(CONTAMINATION_REPORT)
    result = jobs.contamination_report(spark, small_dir)
    assert result.columns == expected.columns
    assert sort_rows(rows := result.collect()) == sort_rows(expected.fetchall())
    assert any(row.contaminated for row in rows)

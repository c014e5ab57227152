from itertools import groupby, pairwise, product

from pyspark.sql import functions as F

from dewline.llm import jobs
from dewline.llm.line_dedup import remove_duplicate_chunks
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    id_order,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    sort_rows,
)


def lines(seed, count):
    return [generate_text((seed, i), 5) for i in range(count)]


def brute_force(rows):
    seen, cleaned = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: id_order(row[0])):
        doc_lines, duplicate_indices, retained_lines = (
            (text or "").split("\n"),
            set(),
            [],
        )
        for i, pair in enumerate(pairwise(doc_lines)):
            if pair in seen:
                duplicate_indices |= {i, i + 1}
            seen.add(pair)
        for is_duplicate, indices in groupby(
            range(len(doc_lines)), duplicate_indices.__contains__
        ):
            passage = [doc_lines[i] for i in indices]
            if not is_duplicate or not "".join(passage).strip():
                retained_lines += passage
        cleaned[doc_id, text] = text and "\n".join(retained_lines)
    return [(doc_id, cleaned[doc_id, text]) for doc_id, text in rows]


def dedupe_with_removed_ranges(spark, rows):
    result = remove_duplicate_chunks(documents(spark, rows), report="removed")
    return sorted(
        (row.doc_id, row.text, [*map(tuple, row.removed)]) for row in result.collect()
    )


def test_shifted_passages_duplicates_and_edge_cases(spark, many_slices, tiny_slices):
    passage = lines("passage", 40)
    rows = [
        (n, "\n".join(lines(n, n % 7) + passage + lines(-n, n % 3)))
        for n in range(1, 60)
    ]
    rows += [(n, "header\nfooter") for n in (100, 101)] + [
        (n, "one line") for n in (102, 103)
    ]
    rows += [
        (104, "\n".join(lines("own", 20) * 3)),
        (105, " \t\n "),
        (None, "header\nfooter"),
    ]
    rows += [
        (106, "\n".join(map(str, range(50_000)))),
        *[(107, "same\nrow")] * 2,
        *make_edge_case_rows(),
    ]
    docs_df = documents(spark, rows)

    result = remove_duplicate_chunks(docs_df)
    cleaned = result.collect()
    assert result.columns == docs_df.columns
    assert all(list(row[2:]) == CONFLICTING_COLUMNS for row in cleaned)
    assert sort_rows(row[:2] for row in cleaned) == sort_rows(brute_force(rows))

    texts = {row.doc_id: row.text for row in cleaned}
    assert texts[1] == rows[0][1]
    assert all(set(passage).isdisjoint(texts[n].split("\n")) for n in range(2, 60))
    assert [texts[n] for n in range(100, 104)] == [
        "header\nfooter",
        "",
        "one line",
        "one line",
    ]


def test_short_duplicate_passages_are_fully_removed_in_any_context(spark):
    rows, expected = [], []
    for n, (count, num_before, num_after) in enumerate(
        product(range(2, 9), range(4), range(4))
    ):
        passage = [generate_text(("passage", n, i), 27) for i in range(count)]
        source = "\n".join(lines(("head", n), 3) + passage + lines(("foot", n), 3))
        before = lines(("before", n), num_before)
        after = lines(("after", n), num_after)
        rows += [(n, source), (1000 + n, "\n".join(before + passage + after))]
        removed = [(num_before, num_before + count)]
        expected += [(n, source, []), (1000 + n, "\n".join(before + after), removed)]
    assert dedupe_with_removed_ranges(spark, rows) == sorted(expected)


def test_keeps_only_first_of_consecutive_duplicate_lines(spark):
    rows = [
        (1, "\n".join(["again"] * 100)),
        (2, "\n".join(["top", *["more"] * 7, "end"])),
    ]
    expected = [(1, "again", [(1, 100)]), (2, "top\nmore\nend", [(2, 8)])]
    assert dedupe_with_removed_ranges(spark, rows) == expected


def test_blank_lines_are_removed_only_within_duplicate_passages(spark):
    rows = [(1, "a\n\n\n\nb"), (2, "c\na\n\n\n\nb\nd"), (3, "e\n\n\n\nf")]
    expected = [(*rows[0], []), (2, "c\nd", [(1, 6)]), (*rows[2], [])]
    assert dedupe_with_removed_ranges(spark, rows) == expected


def test_hash_collision_does_not_remove_distinct_text(spark):
    rows = [(1, "aa\nbb"), (2, "cc\ndd"), (3, "aa\nbb")]
    result = remove_duplicate_chunks(
        documents(spark, rows), report="removed", chunk_hash=F.length
    )
    actual = [
        (row.doc_id, row.text, [*map(tuple, row.removed)]) for row in result.collect()
    ]
    assert sorted(actual) == [(1, "aa\nbb", []), (2, "cc\ndd", []), (3, "", [(0, 2)])]


def test_empty_input(spark):
    assert remove_duplicate_chunks(documents(spark, [])).collect() == []


def test_job_shuffles_text_once_and_uses_no_python_udfs(spark, medium_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    result = jobs.line_dedup(session, medium_dir)
    expected = brute_force(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    assert sort_rows(row[:2] for row in result.collect()) == sort_rows(expected)
    plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
    )
    assert plan.count("FileScan parquet [doc_id") == 1
    assert "Python" not in plan and "Arrow" not in plan

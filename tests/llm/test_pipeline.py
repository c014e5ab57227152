import pyarrow as pa
import pytest

import corpus_pipeline
from dewline.llm import pieces
from dewline.sources.folders import materialize
from tests.llm.corpus import (
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    sort_rows,
)

DOCUMENT_SCHEMA = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
    "n_chars": pa.int64(),
}


def run_stages(spark, data_dir, rows):
    docs_df = input_df = make_dataframe(
        spark, DOCUMENT_SCHEMA, [(*row, None, None, None) for row in rows]
    )
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir))
        assert (
            docs_df.dtypes == input_df.dtypes or name == corpus_pipeline.STAGES[-1][0]
        )
        yield docs_df


def test_each_stage_removes_only_targeted_content(spark, medium_dir):
    texts = dict(read_table_rows(medium_dir, "documents", "doc_id", "text"))
    labels = read_table_rows(medium_dir, "labels", "doc_id", "toxic")
    (benchmark_text,), *_ = read_table_rows(medium_dir, "benchmark", "text")
    passage = "\n".join(generate_text(("line", i), 8) for i in range(30))
    rows = [
        (1, " ".join(texts[doc_id] for doc_id, toxic in labels if toxic)),
        (2, passage),
        (3, f"{generate_text(3, 200)}\n{passage}"),
        (4, generate_text(4, 5000)),
        (5, generate_text(4, 5000) + " more"),
        (6, f"{generate_text(6, 50)} {benchmark_text}"),
        *make_edge_case_rows(),
    ]
    *filtered, encoded_df = run_stages(spark, medium_dir, rows)
    filtered = [stage_df.collect() for stage_df in filtered]

    remaining_ids = [doc_id for doc_id, _ in rows]
    for stage_rows, dropped_ids in zip(
        filtered, [[1], [], [5, 901, 902, 904, None], [6]], strict=True
    ):
        for doc_id in dropped_ids:
            remaining_ids.remove(doc_id)
        assert sort_rows([row.doc_id] for row in stage_rows) == sort_rows(
            [doc_id] for doc_id in remaining_ids
        )

    final_docs = {row.doc_id: row for row in filtered[-1]}
    assert final_docs[2].text == passage
    assert (
        len(generate_text(3, 200))
        <= len(final_docs[3].text)
        == final_docs[3].n_chars
        < len(rows[2][1]) - 500
    )
    decoded = pieces.decode(encoded_df).collect()
    assert sort_rows(decoded) == sort_rows(
        (row.doc_id, row.text or "") for row in filtered[-1]
    )


def test_empty_input(spark, small_dir):
    assert [stage_df.count() for stage_df in run_stages(spark, small_dir, [])] == [
        0
    ] * 5


def test_runs_end_to_end(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir).collect()
    input_count = len(read_table_rows(small_dir, "documents", "doc_id"))
    assert len(result) == pytest.approx(0.8 * input_count, abs=0.15 * input_count)
    assert all(row.round_trip for row in result)

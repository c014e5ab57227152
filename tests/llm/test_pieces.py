import os
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from dewline.llm import jobs, pieces
from dewline.llm.viterbi import Segmenter
from tests.llm.corpus import (
    documents,
    make_dataframe,
    make_edge_case_rows,
    generate_text,
    read_table_rows,
    sort_rows,
)


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], pieces.DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def codec(model):
    return pieces.Codec(model)


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("ethin .=-\n", max_size=120) | st.text(" a", max_size=90)
    )
)
def test_encode_and_decode_match_sentencepiece(codec, texts):
    ids = codec.encode(pa.array([text.encode() for text in texts], pa.binary()))
    expected = [codec.model.encode(text) for text in texts]
    assert ids.to_pylist() == expected
    assert codec.decode(ids).to_pylist() == [
        codec.model.decode(row).encode() for row in expected
    ]


@pytest.mark.parametrize(
    "text",
    [generate_text(1, 3000), generate_text(2, 3000).replace(" ", ""), "a" * 5000],
    ids=len,
)
def test_stream_emits_ids_with_bounded_lookahead(codec, text):
    consumed_chars, ids, committed_length = [], [], 0
    chars = (
        consumed_chars.append(char) or char for char in codec.model.normalize(text)
    )
    for batch in codec.segmenter.stream(chars):
        assert len(consumed_chars) - committed_length <= 3 * codec.segmenter.max_piece
        committed_length += len("".join(codec.model.id_to_piece(batch)))
        ids += batch
    assert ids == codec.model.encode(text)


@given(
    st.dictionaries(
        st.text("ab", min_size=1, max_size=4), st.integers(-20, -1), min_size=1
    ),
    st.text("abc", max_size=60),
)
def test_unigram_segmenter_finds_highest_scoring_path(scores, text):
    vocabulary = list(scores)
    segmenter = Segmenter(
        {piece: piece_id for piece_id, piece in enumerate(vocabulary)},
        scores,
        False,
        -1,
    )
    piece_scores = dict.fromkeys("abc", segmenter.unknown_score) | scores

    @cache
    def compute_best_score(suffix):
        candidates = (piece for piece in piece_scores if suffix.startswith(piece))
        return max(
            (
                piece_scores[piece] + compute_best_score(suffix[len(piece) :])
                for piece in candidates
            ),
            default=0,
        )

    path = [
        vocabulary[piece_id] if piece_id >= 0 else "c"
        for batch in segmenter.stream(text)
        for piece_id in batch
    ]
    assert len("".join(path)) == len(text)
    assert sum(piece_scores[piece] for piece in path) == compute_best_score(text)


def test_detects_unigram_model_file(model):
    # Appended fields override earlier ones; these bytes set the model's type to unigram.
    codec = pieces.Codec(model + b"\x12\x02\x18\x01")
    text = "unbelievably thorough tokenisation"
    assert not codec.segmenter.by_merges
    assert codec.encode(pa.array([text.encode()])).to_pylist() == [
        codec.model.encode(text)
    ]


def test_edge_case_rows_round_trip(spark, codec):
    rows = make_edge_case_rows() + [(1, "x" * 100_000), (2, "  two  spaces ")]
    encoded_df = pieces.encode(documents(spark, rows))
    expected = [(doc_id, codec.model.encode(text or "")) for doc_id, text in rows]
    assert sort_rows(encoded_df.collect()) == sort_rows(
        (*row, len(row[1]), True) for row in expected
    )
    assert sort_rows(pieces.decode(encoded_df).collect()) == sort_rows(
        (i, t or "") for i, t in rows
    )


def test_flags_texts_that_fail_round_trip(spark):
    docs_df = documents(spark, [(1, "61e2968162"), (2, "61ff62")])
    encoded_df = pieces.encode(
        docs_df.withColumn("text", F.unhex("text").cast("string"))
    )
    assert [row.round_trip for row in encoded_df.collect()] == [False, False]


def test_decodes_null_special_and_invalid_ids(spark, codec):
    hello_ids = codec.model.encode("Hello")
    unknown_text = codec.model.decode([0])
    rows = [
        (1, None),
        (2, []),
        (3, [1, *hello_ids, 2]),
        (4, [None, -1, 10**6]),
        (5, [3 + 0xFF]),
    ]
    decoded_df = pieces.decode(
        make_dataframe(spark, {"doc_id": pa.int64(), "ids": pa.list_(pa.int32())}, rows)
    )
    assert [row.text for row in sorted(decoded_df.collect())] == [
        "",
        "",
        "Hello",
        unknown_text * 3,
        "�",
    ]


def test_empty_input(spark):
    assert pieces.decode(pieces.encode(documents(spark, []))).collect() == []


def test_job_matches_sentencepiece(spark, small_dir, codec):
    rows = read_table_rows(small_dir, "documents", "doc_id", "text")
    result = jobs.sentencepiece_ids(spark, small_dir).select(
        "doc_id", "ids", "round_trip"
    )
    assert sorted(result.collect()) == [
        (i, codec.model.encode(t), True) for i, t in sorted(rows)
    ]

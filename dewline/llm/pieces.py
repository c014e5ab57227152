"""SentencePiece encoding and decoding of whole documents, without a shuffle.

The `sentencepiece` library loads the model and normalizes text. Segmentation uses the streaming
Viterbi search in `viterbi`. BPE and unigram models are supported, unless they have user-defined
symbols.
"""

import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from dewline.llm.batches import (
    flatten_text_bytes,
    map_texts,
    run_start_mask,
    broadcast_per_worker,
)
from dewline.llm.columns import doc_id
from dewline.llm.viterbi import Segmenter

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Per-worker encoding cache limits: maximum number of words and maximum word length in bytes.
CACHED_WORDS, CACHED_LENGTH = 1_000_000, 48
_DECODE_BATCH_SIZE = 512


def encode(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode each row's full text, returning `doc_id`, `ids`, `n_tokens` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the text. It is false when the model's
    normalization changes the text, when the text contains U+2581 or invalid UTF-8, or when a model
    without byte fallback encounters an unknown character. The model file is read on the driver,
    by default from the directory in the TOKENIZER_DIR environment variable.

    Null and empty texts produce no ids. Rows are encoded independently, regardless of document id,
    and other columns are ignored. Empty input returns an empty DataFrame.
    """
    get_codec = _broadcast_codec(docs.sparkSession, model_file)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        round_trip = pc.equal(get_codec().decode(ids), texts)
        return [ids, pc.list_value_length(ids).cast(pa.int64()), round_trip]

    schema = "ids array<int>, n_tokens long, round_trip boolean"
    return map_texts(docs, [doc_id()], encode_batch, schema)


def decode(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Decode rows of `doc_id` and `ids` into rows of `doc_id` and `text`.

    Null lists, empty lists and control ids decode to an empty string. Null and out-of-vocabulary
    ids decode to the unknown piece, and byte pieces that form invalid UTF-8 decode to U+FFFD.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, model_file)

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_BATCH_SIZE):
                rows = batch.slice(start, _DECODE_BATCH_SIZE)
                raw_texts = get_codec().decode(rows["ids"]).to_pylist()
                texts = pa.array(
                    [text.decode(errors="replace") for text in raw_texts], pa.string()
                )
                yield pa.record_batch({"doc_id": rows["doc_id"], "text": texts})

    ids = F.coalesce(F.col("ids").cast("array<long>"), F.array()).alias("ids")
    return encoded.select(doc_id(), ids).mapInArrow(
        decode_batches, "doc_id long, text string"
    )


class Codec:
    """SentencePiece encoder and decoder for Arrow arrays."""

    def __init__(self, model_proto: bytes):
        self.model = SentencePieceProcessor(model_proto=model_proto)
        ids, scores, byte_ids, surfaces = {}, {}, {}, []
        for piece_id in range(self.model.vocab_size()):
            piece = self.model.id_to_piece(piece_id)
            if self.model.is_byte(piece_id):
                byte_ids[int(piece[1:-1], 16)] = piece_id
                surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif self.model.is_control(piece_id) or self.model.is_unknown(piece_id):
                surfaces.append(self.model.decode([piece_id]).encode())
            else:
                surfaces.append(piece.replace(SPACE, " ").encode())
                if not self.model.is_unused(piece_id):
                    ids[piece], scores[piece] = piece_id, self.model.get_score(piece_id)

        self.surfaces = pa.array(surfaces, pa.binary())
        self.is_visible = np.array([bool(surface) for surface in surfaces])
        # Flag pieces starting with the dummy prefix space that normalization prepends to each text.
        self.opens_text = np.zeros(len(surfaces), bool)
        if self.model.normalize("a").startswith(SPACE):
            self.opens_text[
                [ids[piece] for piece in ids if piece.startswith(SPACE)]
            ] = True

        byte_fallback_ids = [byte_ids[byte] for byte in sorted(byte_ids)]
        self.segmenter = Segmenter(
            ids, scores, self._is_bpe(), self.model.unk_id(), byte_fallback_ids
        )
        self.stretches = _EncodingCache(self.segmenter)
        # All lattice paths converge at a character boundary if no piece contains the byte pair
        # spanning it, so the text can safely be split there.
        self.converges = np.ones((256, 256), bool)
        self.converges[:, 0x80:0xC0] = False
        byte_pairs = {pair for piece in ids for pair in pairwise(piece.encode())}
        self.converges[tuple(np.array([*byte_pairs], int).reshape(-1, 2).T)] = False

    def encode(self, texts: pa.BinaryArray) -> pa.ListArray:
        """Encode UTF-8 texts as piece ids.

        Texts are split at guaranteed piece boundaries, and each distinct segment is encoded once.
        """
        normalized = [self.model.normalize(text) for text in texts.to_pylist()]
        data, offsets = flatten_text_bytes(pa.array(normalized, pa.large_binary()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self.converges.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        segments = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        segments = segments.dictionary_encode()

        # Sort for locality: consecutive searches then use the same parts of the lattice.
        sort_order = pc.sort_indices(segments.dictionary).to_numpy()
        distinct_segments = segments.dictionary.take(sort_order).to_numpy(
            zero_copy_only=False
        )
        encoded_segments = pa.array(
            map(self.stretches.__getitem__, distinct_segments), pa.large_binary()
        )
        id_bytes, byte_offsets = flatten_text_bytes(
            encoded_segments.take(np.argsort(sort_order)).take(segments.indices)
        )
        ids = id_bytes.view(np.int32)
        offsets = byte_offsets[np.searchsorted(boundaries, offsets)] // 4
        if not self.segmenter.byte_ids:
            ids, offsets = self._with_unknowns_joined(ids, offsets)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of piece ids to bytes."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_vocabulary = (flat_ids >= 0) & (flat_ids < len(self.surfaces))
        flat_ids = np.where(in_vocabulary, flat_ids, self.model.unk_id())
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        texts = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.surfaces.take(flat_ids)), b""
        )

        visible_positions = np.flatnonzero(self.is_visible[flat_ids])
        starts_with_space = np.append(
            self.opens_text[flat_ids[visible_positions]], False
        )
        has_dummy_prefix = starts_with_space[
            np.searchsorted(visible_positions, offsets[:-1])
        ]
        return pc.if_else(
            has_dummy_prefix, pc.binary_replace_slice(texts, 0, 1, b""), texts
        )

    def _with_unknowns_joined(self, ids: np.ndarray, offsets: np.ndarray):
        """Collapse consecutive unknown ids within each text into a single unknown piece."""
        keep_mask = np.append(run_start_mask(ids) | (ids != self.model.unk_id()), True)
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], np.cumsum(keep_mask)[offsets] - 1

    def _is_bpe(self) -> bool:
        """Return whether this is a BPE model.

        The library does not expose the model type, but only unigram models support n-best encoding.
        """
        try:
            return not self.model.nbest_encode_as_ids("a", 2)
        except RuntimeError:
            return True


class _EncodingCache(dict):
    """Cache of text segments (mostly words) to packed 32-bit ids, computed on a cache miss."""

    def __init__(self, segmenter: Segmenter):
        self.segmenter = segmenter

    def __missing__(self, segment: bytes) -> bytes:
        ids = array("i")
        for finalized_ids in self.segmenter.stream(segment.decode(errors="replace")):
            ids.fromlist(finalized_ids)
        if len(segment) > CACHED_LENGTH:
            return ids.tobytes()
        if len(self) >= CACHED_WORDS:
            # Evict the newest half, since frequent words tend to be cached early.
            for _ in range(CACHED_WORDS // 2):
                self.popitem()
        return self.setdefault(segment, ids.tobytes())


def _broadcast_codec(spark: SparkSession, model_file: str | None):
    if not model_file and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            "name a model_file, or its folder in the variable TOKENIZER_DIR"
        )
    model_proto = Path(
        model_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    return broadcast_per_worker(spark, lambda: Codec(model_proto))

"""Exact substring deduplication using a distributed merge sort of a sparse suffix array.

A *window* is a substring of `min_length` bytes. Each window has an *anchor* (a minimizer) in its
first half that depends only on the window's bytes, so identical windows select the same anchor and
adjacent windows usually share one. Only suffixes that start at an anchor are sorted. Each suffix is
truncated at the end of its last window and shuffled with its *lead*, the bytes before the anchor
that its windows cover.

Documents are hash-partitioned into blocks of a few megabytes, followed by four shuffles:

1. Each block emits fingerprints of its *seeds*, the fixed-length prefixes of its suffixes.
2. Repeated seeds are reported back to the blocks. Suffixes with a unique seed are never shuffled.
3. Each block sorts its remaining suffixes and emits front-coded runs, partitioned by seed.
4. Runs are merged with loser trees, yielding the longest common prefix (LCP) of adjacent suffixes.
   The LCPs and leads identify duplicate windows exactly. These return to their blocks for removal.

Duplicates within a run are resolved before the shuffle. Each window of a hot seed is emitted as a
separate suffix, partitioned by a hash of the whole window. Together these prevent a frequent
passage or a large group of duplicates from skewing one task.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import (
    GOLDEN_RATIO_64,
    flatten_text_bytes,
    run_start_mask,
    ranges,
    iter_key_runs,
    get_task_count,
    estimate_text_bytes,
)
from dewline.llm.columns import doc_id, utf8_text
from dewline.llm.suffix_runs import (
    common_prefix_lengths,
    front_encode,
    merge_runs,
    argsort_rows,
    to_sortable_bytes,
    split_front_coded,
)

BLOCKS_PER_TASK = 8
SCAN_WINDOWS = 1 << 16
RUN_BYTES = 8 << 20

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
# A packet holds a NumPy record array for one block or merge. Only suffix runs set `chars`.
_PACKET_SCHEMA = "part long, sender long, records binary, chars binary"
_SEED_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "<u2")])
_SPAN_DTYPE = np.dtype([("start", "<u4"), ("end", "<u4")])
_SUFFIX_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("tie", "<i4"),
        ("anchor", "<u4"),
        ("shared", "<u2"),
        ("length", "<u2"),
        ("lead", "<u2"),
    ]
)
_MAX_COUNT = np.iinfo(_SEED_DTYPE["count"]).max

_Packet = tuple[int, bytes, bytes | None]


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 100,
    block_bytes: int = 4 << 20,
    hot_seed: int = 50_000,
) -> DataFrame:
    """Remove every byte covered by a `min_length`-byte substring that has an earlier occurrence.

    Occurrences are ordered by document id, then by start offset. Matches never cross document
    boundaries, may overlap, and are evaluated against the original input. Returns one row per input
    row: `doc_id`, `n_bytes`, the maximal removed `spans` as UTF-8 byte offsets (end exclusive) and
    the remaining bytes as `kept`. A span boundary may split a multi-byte character.

    Null text is treated as empty. Rows that share an id are separate documents, ordered by text
    hash, so one of two identical rows has its text removed. Null ids sort last. Other columns are
    ignored, and empty input produces empty output. Texts of any length are scanned in chunks.

    `block_bytes` and `hot_seed` (the count at which a seed's windows are spread across partitions)
    affect only performance, never the result.
    """
    if not 16 <= min_length <= 10_000:
        raise ValueError("min_length must be from 16 to 10,000")
    spark = docs.sparkSession
    total_bytes = estimate_text_bytes(docs)
    parallelism = min(
        spark.sparkContext.defaultParallelism, total_bytes // SCAN_WINDOWS
    )
    sorter = _SuffixSort(
        min_length, max(1, parallelism, math.ceil(total_bytes / block_bytes)), hot_seed
    )
    num_tasks = get_task_count(spark, sorter.parts // BLOCKS_PER_TASK)

    def group_by_part(rows: DataFrame):
        return rows.repartition(num_tasks, "part").groupBy("part")

    blocks = docs.select(doc_id(), utf8_text()).withColumns(
        {
            "tie": F.shiftright(F.xxhash64("text"), 32).cast("int"),
            "part": F.pmod(F.xxhash64("doc_id", "text"), F.lit(sorter.parts)),
        }
    )
    seeds = group_by_part(blocks).applyInArrow(
        lambda rows: sorter.count_seeds(rows), _PACKET_SCHEMA
    )
    repeated_seeds = group_by_part(seeds).applyInArrow(
        lambda counts: sorter.repeated_seeds(counts), _PACKET_SCHEMA
    )
    runs = (
        group_by_part(blocks)
        .cogroup(group_by_part(repeated_seeds))
        .applyInArrow(
            lambda rows, counts: sorter.sorted_runs(rows, counts), _PACKET_SCHEMA
        )
    )
    spans = group_by_part(runs).applyInArrow(
        lambda packets: sorter.merge(packets), _PACKET_SCHEMA
    )
    return (
        group_by_part(blocks)
        .cogroup(group_by_part(spans))
        .applyInArrow(_remove_spans, _RESULT_SCHEMA)
    )


class _Block:
    """One block's documents, sorted earliest first and concatenated into a single byte buffer."""

    def __init__(self, rows: pa.Table):
        rows = rows.sort_by([(name, "ascending") for name in ("doc_id", "tie", "text")])
        self.number = rows["part"][0].as_py()
        self.doc_ids = rows["doc_id"]
        self.ranks = self.doc_ids.fill_null(np.iinfo(np.int64).max).to_numpy()
        self.ties = rows["tie"].to_numpy()
        self.data, self.offsets = flatten_text_bytes(rows["text"].combine_chunks())

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1


@dataclass(frozen=True)
class _SuffixSort:
    """The stages between shuffles. `parts` is the number of both blocks and merge partitions."""

    window: int
    parts: int
    hot_seed: int

    @property
    def seed(self) -> int:
        """The seed length in bytes: half a window, rounded down to whole 64-bit words."""
        return 8 * (self.window // 16)

    @property
    def max_lead(self) -> int:
        return self.window - self.seed

    def count_seeds(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        hashes = [
            self._codes(block, anchors, self.seed)
            for anchors, _, _ in self._anchors(block)
        ]
        hashes, counts = np.unique(_concat_arrays(hashes, np.int64), return_counts=True)
        seeds = _build_records(
            _SEED_DTYPE, hashes & 0xFFFFFFFF, np.minimum(counts, _MAX_COUNT)
        )
        return _packets_to_table(block.number, _partition_records(hashes >> 32, seeds))

    def repeated_seeds(self, packets: pa.Table) -> pa.Table:
        seeds, block_ids = _decode_packets(packets, _SEED_DTYPE)
        _, group_ids = np.unique(seeds["fingerprint"], return_inverse=True)
        totals = np.bincount(group_ids, seeds["count"])[group_ids]
        seeds = _build_records(
            _SEED_DTYPE, seeds["fingerprint"], np.minimum(totals, _MAX_COUNT)
        )
        is_repeated = totals > 1
        return _packets_to_table(
            packets["part"][0].as_py(),
            _partition_records(block_ids[is_repeated], seeds[is_repeated]),
        )

    def sorted_runs(self, rows: pa.Table, packets: pa.Table) -> pa.Table:
        block = _Block(rows)
        seeds, parts = _decode_packets(packets.sort_by("sender"), _SEED_DTYPE)
        repeated_hashes = np.append(
            parts << 32 | seeds["fingerprint"], np.iinfo(np.int64).max
        )
        is_hot = seeds["count"] >= min(self.hot_seed, _MAX_COUNT)

        def iter_candidates() -> Iterator[np.ndarray]:
            for anchors, first_starts, last_starts in self._anchors(block):
                hashes = self._codes(block, anchors, self.seed)
                indices = np.searchsorted(repeated_hashes, hashes)
                is_repeated = repeated_hashes[indices] == hashes
                candidates = np.stack(
                    [anchors, first_starts, last_starts, hashes >> 32]
                )[:, is_repeated]
                yield np.vstack([candidates, is_hot[indices[is_repeated]]])

        batches = _coalesce_matrices(iter_candidates(), RUN_BYTES // self.window)
        runs = (run for batch in batches for run in self._runs(block, *batch))
        return _packets_to_table(block.number, runs)

    def merge(self, packets: pa.Table) -> pa.Table:
        is_run = packets["chars"].is_valid().to_numpy()
        runs = packets.filter(is_run)
        resolved_spans = packets.filter(~is_run)
        forwarded_spans = [
            (row["sender"], row["records"], None) for row in resolved_spans.to_pylist()
        ]
        new_spans = self._repeats(runs) if runs.num_rows else []
        return _packets_to_table(
            packets["part"][0].as_py(), [*forwarded_spans, *new_spans]
        )

    def _anchors(
        self, block: _Block
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each chunk's anchors with the start offsets of their first and last windows.

        A window's anchor is the leftmost position whose eight bytes have the minimum hash.
        """
        num_windows = len(block.data) - self.window + 1
        num_candidates = self.max_lead + 1
        position_mask = np.uint64(2 * SCAN_WINDOWS - 1)
        for chunk_start in range(0, num_windows, SCAN_WINDOWS):
            chunk_size = min(SCAN_WINDOWS, num_windows - chunk_start)
            min_hashes = (
                np.ndarray(
                    chunk_size + num_candidates - 1,
                    "<u8",
                    block.data,
                    chunk_start,
                    (1,),
                )
                * GOLDEN_RATIO_64
            )
            min_hashes &= ~position_mask
            min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
            width = 1
            while step := min(width, num_candidates - width):
                min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
                width = width + step
            first_starts = np.flatnonzero(run_start_mask(min_hashes))
            anchors = chunk_start + (min_hashes[first_starts] & position_mask).astype(
                np.int64
            )
            doc_indices = block.document_at(anchors)
            last_starts = chunk_start + np.append(first_starts[1:], chunk_size) - 1
            last_starts = np.minimum(
                last_starts, block.offsets[doc_indices + 1] - self.window
            )
            first_starts = np.maximum(
                chunk_start + first_starts, block.offsets[doc_indices]
            )
            in_bounds = first_starts <= last_starts
            yield anchors[in_bounds], first_starts[in_bounds], last_starts[in_bounds]

    def _codes(self, block: _Block, starts: np.ndarray, length: int) -> np.ndarray:
        """Hash substrings into a target partition (high 32 bits) and fingerprint (low 32 bits)."""
        words = np.ndarray(len(block.data) - 7, "<u8", block.data, 0, (1,))
        hashes = np.zeros(len(starts), np.uint64)
        for offset in [*range(0, length - 8, 8), length - 8]:
            hashes = (hashes ^ words[starts + offset]) * GOLDEN_RATIO_64
            hashes ^= hashes >> 29
        return ((hashes >> 32) % self.parts << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )

    def _runs(
        self, block: _Block, anchors, first_starts, last_starts, parts, is_hot
    ) -> Iterator[_Packet]:
        """Sort suffixes, given in text order, into one run per partition.

        Local duplicates are emitted directly as spans.
        """
        lengths = last_starts + self.window - anchors
        lead_lengths = anchors - first_starts
        windows = sliding_window_view(np.pad(block.data, self.window), self.window)
        suffixes = windows[anchors + self.window] * _length_mask(lengths, self.window)
        leads = windows[:, ::-1][anchors, : self.max_lead] * _length_mask(
            lead_lengths, self.max_lead
        )
        order = argsort_rows(
            to_sortable_bytes(parts),
            suffixes,
            to_sortable_bytes(lengths),
            leads,
            to_sortable_bytes(lead_lengths),
        )

        is_first = run_start_mask(
            lengths[order],
            lead_lengths[order],
            _as_strings(suffixes[order]),
            _as_strings(leads[order]),
        )
        duplicates = order[~is_first]
        order = order[is_first]
        if len(duplicates):
            spans = _build_records(
                _SPAN_DTYPE,
                first_starts[duplicates],
                last_starts[duplicates] + self.window,
            )
            yield block.number, spans.tobytes(), None

        hot_indices = np.sort(order[is_hot[order] > 0])
        order = order[is_hot[order] == 0]
        hot_starts = ranges(
            first_starts[hot_indices],
            last_starts[hot_indices] - first_starts[hot_indices] + 1,
        )
        for offset in range(0, len(hot_starts), RUN_BYTES // self.window):
            batch_starts = hot_starts[offset : offset + RUN_BYTES // self.window]
            batch_parts = self._codes(block, batch_starts, self.window) >> 32
            yield from self._runs(
                block,
                batch_starts,
                batch_starts,
                batch_starts,
                batch_parts,
                np.zeros_like(batch_starts),
            )

        parts = parts[order]
        suffixes = suffixes[order]
        leads = leads[order]
        prefix_lengths = common_prefix_lengths(
            suffixes, lengths[order]
        ) * ~run_start_mask(parts)
        doc_indices = block.document_at(anchors[order])
        locations = block.ranks[doc_indices], block.ties[doc_indices], anchors[order]
        records = _build_records(
            _SUFFIX_DTYPE,
            *locations,
            prefix_lengths,
            lengths[order],
            lead_lengths[order],
        )
        for start, end in iter_key_runs(parts):
            run = records[start:end]
            tails = front_encode(suffixes[start:end], run["length"], run["shared"])
            lead_bytes = leads[start:end][_length_mask(run["lead"], self.max_lead)]
            chars = zstandard.compress(tails.tobytes() + lead_bytes.tobytes(), 1)
            yield int(parts[start]), run.tobytes(), chars

    def _repeats(self, runs: pa.Table) -> Iterator[_Packet]:
        """Merge the runs and return the spans of duplicate windows, partitioned by source block."""
        encoded_runs, lead_bytes = [], []
        for records, chars in zip(
            runs["records"].to_pylist(), runs["chars"].to_pylist()
        ):
            run = np.frombuffer(records, _SUFFIX_DTYPE)
            chars = zstandard.decompress(chars)
            encoded_runs.append(
                (
                    run["shared"].tolist(),
                    split_front_coded(chars, run["length"], run["shared"]),
                )
            )
            lead_bytes.append(chars[len(chars) - int(run["lead"].sum()) :])
        order, prefix_lengths = merge_runs(encoded_runs)

        suffixes, block_ids = _decode_packets(runs, _SUFFIX_DTYPE)
        leads = np.zeros((len(suffixes), self.max_lead), np.uint8)
        leads[_length_mask(suffixes["lead"], self.max_lead)] = np.frombuffer(
            b"".join(lead_bytes), "u1"
        )
        min_duplicate_lead, max_duplicate_lead = np.empty((2, len(order)), np.int64)
        min_duplicate_lead[order], max_duplicate_lead[order] = self._repeated_leads(
            suffixes[order], leads[order], prefix_lengths
        )
        has_duplicate = min_duplicate_lead <= max_duplicate_lead
        anchors = suffixes["anchor"][has_duplicate]
        spans = _build_records(
            _SPAN_DTYPE,
            anchors - max_duplicate_lead[has_duplicate],
            anchors - min_duplicate_lead[has_duplicate] + self.window,
        )
        return _partition_records(block_ids[has_duplicate], spans)

    def _repeated_leads(
        self, suffixes: np.ndarray, leads: np.ndarray, prefix_lengths: np.ndarray
    ):
        """Return each sorted suffix's min and max lead among windows with an earlier occurrence.

        Two windows that start the same distance before their anchors are equal if their leads match
        over that distance and every LCP between their suffixes covers the rest of the window.
        """
        num_suffixes = len(suffixes)
        lead_order = argsort_rows(leads, to_sortable_bytes(suffixes["lead"]))
        lead_prefix_lengths = common_prefix_lengths(
            leads[lead_order], suffixes["lead"][lead_order]
        )
        lead_rank = np.argsort(lead_order)
        corpus_order = np.lexsort(
            (suffixes["anchor"], suffixes["tie"], suffixes["doc_id"])
        )
        max_leads = suffixes["lead"][corpus_order]
        min_leads = self.window - suffixes["length"][corpus_order]

        min_duplicate_lead = np.full(num_suffixes, self.window)
        max_duplicate_lead = np.full(num_suffixes, -1)
        for lead in range(self.max_lead + 1):
            rows = corpus_order[(min_leads <= lead) & (lead <= max_leads)]
            suffix_groups = np.cumsum(prefix_lengths < self.window - lead)[rows]
            lead_groups = np.cumsum(lead_prefix_lengths < lead)[lead_rank[rows]]
            _, first_indices = np.unique(
                suffix_groups * (num_suffixes + 1) + lead_groups, return_index=True
            )
            duplicates = np.delete(rows, first_indices)
            min_duplicate_lead[duplicates], max_duplicate_lead[duplicates] = (
                np.minimum(min_duplicate_lead[duplicates], lead),
                lead,
            )
        return min_duplicate_lead, max_duplicate_lead


def _remove_spans(rows: pa.Table, packets: pa.Table) -> pa.Table:
    """Merge a block's overlapping or adjacent spans and remove them from its documents."""
    block = _Block(rows)
    spans, _ = _decode_packets(packets, _SPAN_DTYPE)
    spans = spans[np.argsort(spans["start"])]
    starts = spans["start"].astype(np.int64)
    running_max_end = np.maximum.accumulate(spans["end"].astype(np.int64))
    is_new_span = run_start_mask(block.document_at(starts))
    is_new_span[1:] |= starts[1:] > running_max_end[:-1]
    starts = starts[is_new_span]
    ends = running_max_end[np.roll(is_new_span, -1)]

    boundaries = np.concatenate(
        [[0], np.stack([starts, ends], axis=1).ravel(), [len(block.data)]]
    )
    kept_bytes = block.data[
        np.repeat(np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries))
    ]
    span_offsets = np.searchsorted(starts, block.offsets)
    kept_offsets = block.offsets - np.append(0, np.cumsum(ends - starts))[span_offsets]
    doc_starts = block.offsets[block.document_at(starts)]
    relative_spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    buffers = [
        None,
        pa.py_buffer(kept_offsets.astype(np.int32)),
        pa.py_buffer(kept_bytes),
    ]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_bytes": np.diff(block.offsets),
            "spans": pa.ListArray.from_arrays(
                span_offsets.astype(np.int32), relative_spans
            ),
            "kept": pa.Array.from_buffers(pa.binary(), rows.num_rows, buffers),
        }
    )


def _length_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint16) < lengths.astype(np.uint16)[:, None]


def _as_strings(matrix: np.ndarray) -> np.ndarray:
    return matrix.view(f"S{matrix.shape[1]}").ravel()


def _concat_arrays(arrays: list[np.ndarray], dtype: type) -> np.ndarray:
    return np.concatenate([np.empty(0, dtype), *arrays])


def _coalesce_matrices(
    matrices: Iterable[np.ndarray], min_columns: int
) -> Iterator[np.ndarray]:
    """Stack matrices horizontally into batches at least `min_columns` wide, except the last."""
    pending, num_columns = [], 0
    for matrix in matrices:
        pending.append(matrix)
        num_columns += matrix.shape[1]
        if num_columns >= min_columns:
            yield np.hstack(pending)
            pending, num_columns = [], 0
    if num_columns:
        yield np.hstack(pending)


def _build_records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays(fields, dtype))


def _partition_records(parts: np.ndarray, records: np.ndarray) -> Iterator[_Packet]:
    return (
        (int(parts[start]), records[start:end].tobytes(), None)
        for start, end in iter_key_runs(parts)
    )


def _packets_to_table(sender: int, packets: Iterable[_Packet]) -> pa.Table:
    parts, records, chars = list(zip(*packets)) or [(), (), ()]
    return pa.table(
        {
            "part": pa.array(parts, pa.int64()),
            "sender": pa.array([sender] * len(parts), pa.int64()),
            "records": pa.array(records, pa.binary()),
            "chars": pa.array(chars, pa.binary()),
        }
    )


def _decode_packets(
    packets: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize the packets and return all their records along with each record's sender."""
    payloads = packets["records"].to_pylist()
    counts = np.array(
        [len(payload) // dtype.itemsize for payload in payloads], np.int64
    )
    senders = np.array(packets["sender"].to_pylist(), np.int64)
    return np.frombuffer(b"".join(payloads), dtype), np.repeat(senders, counts)

"""Hamming-distance self-join of 64-bit fingerprints, using the general pigeonhole principle.

The bits are split into m partitions, each with a threshold (-1 skips the partition). If the
thresholds sum to max_distance - m + 1, any fingerprint within max_distance is within the threshold
in at least one partition. Thresholds can therefore be chosen per fingerprint to minimize cost and
avoid partitions that produce many candidates. Correlated bits are grouped together, so that a
fingerprint has many matches in only a few partitions and is selective in the rest. See Qin et al.,
"GPH: Similarity Search in Hamming Space" (ICDE 2018).
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import (
    PARTIAL_SUM_SCHEMA,
    merge_partial_sums,
    broadcast_per_worker,
    to_partial_sum_batch,
)
from dewline.llm.scratch import materialize_compact
from dewline.operators.lookup import Lookup

BITS = 64
# Candidate counts are estimated from exact histograms over sub-partitions (pieces) of at most
# this many bits.
PIECE_BITS = 16
# Shuffling one probe costs about as much as verifying this many candidates.
PROBE_COST = 8

_BUCKET_KEYS = ["partition", "bucket"]


def find_hamming_pairs(
    fingerprints: DataFrame, max_distance: int, hot_bucket_threshold: int | None = None
) -> DataFrame:
    """Return all pairs (`a`, `b`) of `fingerprint` values within `max_distance`, with a < b.

    The result may contain duplicate pairs. In buckets larger than `hot_bucket_threshold`, pairwise
    comparison would cost more than enumerating bit flips. These buckets use a meet-in-the-middle
    join, flipping up to half of `max_distance` bits on each side to find the same pairs in linear
    time.
    """
    if not 0 <= max_distance <= 8:
        raise ValueError("max_distance must be from 0 to 8")
    plan = SearchPlan.fit(fingerprints, max_distance)
    fingerprint = F.col("fingerprint")
    bucket_keys = F.array(
        *(fingerprint.bitwiseAND(F.lit(mask).cast("long")) for mask in plan.masks)
    )
    index = fingerprints.select(
        F.posexplode(bucket_keys).alias(*_BUCKET_KEYS), fingerprint.alias("b")
    )

    get_plan = broadcast_per_worker(fingerprints.sparkSession, lambda: plan)
    probes = fingerprints.select(fingerprint).mapInArrow(
        lambda batches: (
            probe_batch for batch in batches for probe_batch in get_plan().probes(batch)
        ),
        "partition int, bucket long, a long",
    )

    probe_radius = math.ceil(max_distance / 2)
    hot_bucket_threshold = hot_bucket_threshold or PROBE_COST * hamming_ball_size(
        BITS, probe_radius
    )
    bucket_sizes = index.groupBy(_BUCKET_KEYS).count()
    hot_buckets = Lookup(
        materialize_compact(
            bucket_sizes.filter(F.col("count") > hot_bucket_threshold).select(
                _BUCKET_KEYS
            )
        ),
        _BUCKET_KEYS,
    )
    if hot_buckets.size_bytes:
        probe_variants = _explode_bit_flips(
            hot_buckets.join(probes, "left_semi"), "a", probe_radius
        )
        index_variants = _explode_bit_flips(
            hot_buckets.join(index, "left_semi"), "b", max_distance - probe_radius
        )
        candidates = (
            probes.join(hot_buckets.join(index, "left_anti"), _BUCKET_KEYS)
            .select("a", "b")
            .unionByName(probe_variants.join(index_variants, "middle").select("a", "b"))
        )
    else:
        candidates = probes.join(index, _BUCKET_KEYS).select("a", "b")
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return candidates.filter((F.col("a") < F.col("b")) & (distance <= max_distance))


class SearchPlan:
    """Bit partitions and the fixed-size histograms used to choose their thresholds."""

    def __init__(
        self, partitions: list[list[int]], histograms: np.ndarray, max_distance: int
    ):
        self.partitions = partitions
        self.max_distance = max_distance
        self.masks = [int(_build_flip_masks([bits])[0]) for bits in partitions]
        self.total = max(1.0, histograms[0].sum())
        histogram_iter = iter(histograms)
        self.pieces = [
            [
                (piece, self._by_distance(next(histogram_iter), len(piece)))
                for piece in _pieces(bits)
            ]
            for bits in partitions
        ]

    @classmethod
    def fit(cls, fingerprints: DataFrame, max_distance: int) -> "SearchPlan":
        """Build a plan from the bit correlations and per-piece histograms of all fingerprints."""

        def compute_moments(bits: np.ndarray) -> np.ndarray:
            augmented = np.column_stack([bits, np.ones(len(bits))])
            return augmented.T @ augmented

        moments = _sum_bit_statistic(
            fingerprints, compute_moments, (BITS + 1, BITS + 1)
        )
        num_partitions = choose_partition_count(moments[-1, -1], max_distance)
        partitions = group_bits(_correlation_matrix(moments), num_partitions)
        pieces = [piece for bits in partitions for piece in _pieces(bits)]

        def compute_histograms(bits: np.ndarray) -> np.ndarray:
            return np.stack(
                [
                    np.bincount(
                        _pack_piece_bits(bits, piece), minlength=1 << PIECE_BITS
                    )
                    for piece in pieces
                ]
            )

        histograms = _sum_bit_statistic(
            fingerprints, compute_histograms, (len(pieces), 1 << PIECE_BITS)
        )
        return cls(partitions, histograms, max_distance)

    def probes(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the index buckets to probe for each fingerprint."""
        values = batch["fingerprint"].to_numpy()
        thresholds = allocate_thresholds(self.costs(values))
        for partition_id, bits in enumerate(self.partitions):
            for threshold in np.unique(
                thresholds[partition_id][thresholds[partition_id] >= 0]
            ):
                flip_masks = hamming_ball_masks(bits, threshold)
                queries = values[thresholds[partition_id] == threshold]
                for query_batch in np.array_split(
                    queries, math.ceil(len(queries) * len(flip_masks) / 1e6)
                ):
                    buckets = (
                        (query_batch & self.masks[partition_id])[:, None] ^ flip_masks
                    ).ravel()
                    partition_ids = np.full(len(buckets), partition_id, np.int32)
                    columns = [
                        partition_ids,
                        buckets,
                        np.repeat(query_batch, len(flip_masks)),
                    ]
                    yield pa.record_batch(columns, names=[*_BUCKET_KEYS, "a"])

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate candidate count plus probe cost, indexed by [partition, threshold + 1, value]."""
        bits = _unpack_bits(values)
        num_distances = self.max_distance + 1
        costs = np.zeros((len(self.partitions), num_distances + 1, len(values)))
        for partition_id, pieces in enumerate(self.pieces):
            # Assume the pieces are independent and convolve their distance distributions.
            distance_probs = np.zeros((num_distances, len(values)))
            distance_probs[0] = 1
            for piece, table in pieces:
                piece_probs = table[:, _pack_piece_bits(bits, piece)]
                distance_probs = np.stack(
                    [
                        (distance_probs[: d + 1] * piece_probs[d::-1]).sum(axis=0)
                        for d in range(num_distances)
                    ]
                )
            probe_counts = [
                [hamming_ball_size(len(self.partitions[partition_id]), d)]
                for d in range(num_distances)
            ]
            costs[partition_id, 1:] = self.total * distance_probs.cumsum(
                axis=0
            ) + PROBE_COST * np.array(probe_counts)
        return costs

    def _by_distance(self, histogram: np.ndarray, width: int) -> np.ndarray:
        """Return the fraction of fingerprints at each exact distance from each piece value."""
        values = np.arange(1 << width)
        table = np.zeros((self.max_distance + 1, len(values)), np.float32)
        table[0] = histogram[values] / self.total
        for bit in range(width):
            table[1:] += table[:-1, values ^ (1 << bit)]
        return table


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint using dynamic programming.

    `costs[p, u]` is the cost of allocating u units to partition p, giving it a threshold of u - 1.
    The full budget of max_distance + 1 units must be allocated.
    """
    _, num_choices, num_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for partition_costs in costs[1:]:
        options = [
            partition_costs[: units + 1] + min_costs[units::-1]
            for units in range(num_choices)
        ]
        backpointers.append(np.stack([option.argmin(axis=0) for option in options]))
        min_costs = np.stack([option.min(axis=0) for option in options])
    remaining = np.full(num_fingerprints, num_choices - 1)
    units = []
    for backpointer in reversed(backpointers):
        units.append(backpointer[remaining, np.arange(num_fingerprints)])
        remaining = remaining - units[-1]
    return np.stack([remaining, *reversed(units)]) - 1


def group_bits(correlations: np.ndarray, num_partitions: int) -> list[list[int]]:
    """Partition the bits evenly, greedily adding the bit most correlated with each partition."""
    abs_correlations = np.abs(correlations) * (1 - np.eye(BITS))
    unassigned, partitions = list(range(BITS)), []
    for remaining_partitions in range(num_partitions, 0, -1):
        partition_bits = []
        for _ in range(len(unassigned) // remaining_partitions):
            affinity = abs_correlations[
                np.ix_(unassigned, partition_bits or unassigned)
            ].sum(axis=1)
            partition_bits.append(unassigned.pop(int(affinity.argmax())))
        partitions.append(partition_bits)
    return partitions


def choose_partition_count(num_fingerprints: float, max_distance: int) -> int:
    """Return the lowest-cost partition count. Larger inputs favor fewer, wider partitions."""

    def estimate_cost(num_partitions: int) -> float:
        width = BITS // num_partitions
        allocations = [
            (max_distance + 1 + partition_id) // num_partitions
            for partition_id in range(num_partitions)
        ]
        return sum(hamming_ball_size(width, units - 1) for units in allocations) * (
            PROBE_COST + num_fingerprints / 2**width
        )

    return min(range(1, max_distance + 2), key=estimate_cost)


def hamming_ball_size(width: int, radius: int) -> int:
    """Count the ways to flip up to `radius` of `width` bits."""
    return sum(math.comb(width, num_flips) for num_flips in range(radius + 1))


def hamming_ball_masks(bits: Iterable[int], radius: int) -> np.ndarray:
    """Return all XOR masks that flip up to `radius` of the given bits."""
    return _build_flip_masks(
        positions
        for num_flips in range(radius + 1)
        for positions in combinations(bits, num_flips)
    )


def _explode_bit_flips(df: DataFrame, col_name: str, radius: int) -> DataFrame:
    flip_mask = F.explode(F.lit(hamming_ball_masks(range(BITS), radius))).alias("flip")
    exploded = df.select(col_name).distinct().select(col_name, flip_mask)
    return exploded.select(
        col_name, F.col(col_name).bitwiseXOR(F.col("flip")).alias("middle")
    )


def _sum_bit_statistic(
    fingerprints: DataFrame,
    statistic: Callable[[np.ndarray], np.ndarray],
    shape: tuple[int, int],
) -> np.ndarray:
    """Apply `statistic` to the bit matrix of each fingerprint batch and sum the results."""

    def compute_partial_sum(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = sum(
            statistic(_unpack_bits(batch["fingerprint"].to_numpy()))
            for batch in batches
        )
        if np.ndim(total):
            yield to_partial_sum_batch(total.ravel().astype(np.int64))

    partial_sums = fingerprints.select("fingerprint").mapInArrow(
        compute_partial_sum, PARTIAL_SUM_SCHEMA
    )
    return merge_partial_sums(partial_sums, math.prod(shape), np.int64).reshape(shape)


def _correlation_matrix(moments: np.ndarray) -> np.ndarray:
    joint_probs = moments[:BITS, :BITS] / max(1.0, moments[-1, -1])
    covariance = joint_probs - np.outer(np.diag(joint_probs), np.diag(joint_probs))
    stddev = np.sqrt(np.diag(covariance)) + 1e-12
    return covariance / np.outer(stddev, stddev)


def _pieces(bits: list[int]) -> list[np.ndarray]:
    return np.array_split(bits, math.ceil(len(bits) / PIECE_BITS))


def _unpack_bits(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        values.astype("<i8").view(np.uint8), bitorder="little"
    ).reshape(-1, BITS)


def _pack_piece_bits(bits: np.ndarray, piece: np.ndarray) -> np.ndarray:
    return bits[:, piece] @ (1 << np.arange(len(piece)))


def _build_flip_masks(bit_sets: Iterable[Iterable[int]]) -> np.ndarray:
    masks = [sum(1 << bit for bit in positions) for positions in bit_sets]
    return np.array(masks, np.uint64).view(np.int64)

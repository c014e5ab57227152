"""Front coding for sorted suffix runs, and a k-way merge that skips known common prefixes.

See Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (IPDPS 2020).
"""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

_EXHAUSTED = -1


def argsort_rows(*matrices: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows by their concatenated bytes across `matrices`."""
    keys = np.hstack(matrices)
    return np.argsort(keys.view(f"S{keys.shape[1]}").ravel(), kind="stable")


def to_sortable_bytes(numbers: np.ndarray) -> np.ndarray:
    """Encode integers below 2**32 as big-endian byte rows, preserving their sort order."""
    return numbers.astype(">u4").view(np.uint8).reshape(-1, 4)


def common_prefix_lengths(strings: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the common prefix length, in bytes, of each zero-padded string and its predecessor."""
    mismatches = strings[1:] != strings[:-1]
    first_mismatch = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), strings.shape[1]
    )
    prefix_lengths = np.zeros(len(strings), np.int64)
    prefix_lengths[1:] = np.minimum(
        first_mismatch, np.minimum(lengths[1:], lengths[:-1])
    )
    return prefix_lengths


def front_encode(
    strings: np.ndarray, lengths: np.ndarray, prefix_lengths: np.ndarray
) -> np.ndarray:
    """Strip the common prefix from each string and concatenate the remaining tails."""
    columns = np.arange(strings.shape[1], dtype=lengths.dtype)
    return strings[(columns >= prefix_lengths[:, None]) & (columns < lengths[:, None])]


def split_front_coded(
    encoded: bytes, lengths: np.ndarray, prefix_lengths: np.ndarray
) -> list[bytes]:
    """Split the output of `front_encode` into individual tails."""
    ends = np.cumsum(lengths - prefix_lengths, dtype=np.int64).tolist()
    return [encoded[start:end] for start, end in pairwise([0, *ends])]


def merge_runs(
    runs: Sequence[tuple[list[int], list[bytes]]],
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs, each a (prefix lengths, tails) pair, using a loser tree.

    Returns the sort order, as indices into the concatenated runs, and the common prefix length of
    each string and its predecessor in that order.

    Strings are never decoded. Each loser stays encoded relative to the string that beat it, so all
    candidates on the last winner's path, including its successor, are encoded relative to that
    winner. Of two candidates, the one with the longer common prefix sorts first. Bytes are compared
    only on a tie, and only within the tails.
    """
    num_leaves = 1 << (len(runs) - 1).bit_length()
    prefix_lengths, tails, leaf_indices, heads = [], [], [], []
    for leaf in range(num_leaves):
        run_prefix_lengths, run_tails = runs[leaf] if leaf < len(runs) else ([], [])
        heads.append(len(prefix_lengths))
        prefix_lengths += [*run_prefix_lengths, _EXHAUSTED]
        tails += [*run_tails, b""]
        leaf_indices += [leaf] * (len(run_tails) + 1)

    def compare_and_recode(left: int, right: int) -> tuple[int, int]:
        """Return (winner, loser), re-encoding the loser relative to the winner."""
        if prefix_lengths[left] != prefix_lengths[right]:
            return (
                (left, right)
                if prefix_lengths[left] > prefix_lengths[right]
                else (right, left)
            )
        left_tail, right_tail = tails[left], tails[right]
        common_length = (
            _common_prefix_length(left_tail, right_tail)
            if left_tail[:1] == right_tail[:1]
            else 0
        )
        if (
            right_tail[common_length : common_length + 1]
            < left_tail[common_length : common_length + 1]
        ):
            left, right, right_tail = right, left, left_tail
        prefix_lengths[right] += common_length
        tails[right] = right_tail[common_length:]
        return left, right

    winners = [0] * num_leaves + heads
    losers = [0] * num_leaves
    for node in range(num_leaves - 1, 0, -1):
        winners[node], losers[node] = compare_and_recode(
            winners[2 * node], winners[2 * node + 1]
        )

    merged, winner = [], winners[1]
    while prefix_lengths[winner] != _EXHAUSTED:
        merged.append(winner)
        node = num_leaves + leaf_indices[winner]
        winner += 1
        while node := node >> 1:
            if prefix_lengths[losers[node]] >= prefix_lengths[winner]:
                winner, losers[node] = compare_and_recode(winner, losers[node])

    order = np.array(merged, np.int64)
    return order - np.array(leaf_indices)[order], np.array(prefix_lengths)[order]


def _common_prefix_length(left: bytes, right: bytes) -> int:
    min_length = min(len(left), len(right))
    diff_bits = int.from_bytes(left[:min_length]) ^ int.from_bytes(right[:min_length])
    return min_length - (diff_bits.bit_length() + 7) // 8

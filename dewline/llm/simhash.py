"""Near-duplicate document detection with SimHash.

Text is tokenized on ASCII whitespace, and only A to Z are lowercased. Each shingle of
`shingle_words` consecutive words is joined with spaces and hashed with XXH64 (seed 42); a shorter
text forms a single shingle. A fingerprint bit is set if it is set in more than half of the hashes.
Fingerprints within Hamming distance `max_distance` are connected by an edge, and each connected
component is a group of near-duplicates.

Fingerprints are deduplicated before the pair search, so exact duplicates cost only one row.

Null, empty and blank texts have fingerprint zero and are matched like any other. Rows that share an
id are treated as separate documents, and null ids sort last. Empty input produces empty output.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from dewline.llm.batches import map_texts
from dewline.llm.columns import doc_key, pack_with_key, packed_row, unpack_struct
from dewline.llm.components import min_value_per_component
from dewline.llm.hot_keys import salted_join
from dewline.llm.pigeonhole import find_hamming_pairs
from dewline.llm.scratch import materialize_compact
from dewline.sources.folders import materialize

SEED = 42
_HASH_BATCH_SIZE = 1 << 15


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, long `fingerprint` and `component_id` (its group's lowest id)."""
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id", "fingerprint", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the first row of each group, with all its columns. Identical rows are deduplicated."""
    representatives = _group_near_duplicates(docs, shingle_words, max_distance).filter(
        F.col("key") == F.col("first")
    )
    deduplicated = (
        pack_with_key(docs)
        .dropDuplicates(["key"])
        .join(representatives, "key", "left_semi")
    )
    return unpack_struct(deduplicated, packed_row())


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a UTF-8 text as a signed 64-bit integer."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key` and `fingerprint`, with its group's minimum key as `first`."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        values = [fingerprint(text, shingle_words) for text in texts.to_pylist()]
        return [pa.array(values, pa.int64())]

    fingerprints = materialize(
        map_texts(docs, [doc_key()], compute_fingerprints, "fingerprint long")
    )
    distinct_fingerprints = materialize_compact(
        fingerprints.groupBy("fingerprint").agg(
            F.min("key").alias("value"), F.count("*").alias("copies")
        )
    )
    edges = materialize_compact(find_hamming_pairs(distinct_fingerprints, max_distance))
    nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "node")
    representatives = nodes.join(
        min_value_per_component(nodes, edges), "node", "left"
    ).select(
        F.col("node").alias("fingerprint"), F.coalesce("least", "value").alias("first")
    )
    return salted_join(
        fingerprints, representatives, "fingerprint", sizes=distinct_fingerprints
    )

"""Dense clusters of distinct vectors, used to count similarity links without pairwise comparison.

A cluster (the `clump` column) contains vectors within half the angular threshold of a centroid. By
the spherical triangle inequality, every pair of members is linked. Clustering is only an
optimization: unclustered vectors and vectors in different clusters are compared as usual.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.batches import broadcast_per_worker
from dewline.llm.vectors import batch_by_dimension, l2_normalize
from dewline.sources.folders import materialize

NO_CLUSTER = -1
# Prevents rounding error from clustering two vectors just below the cosine similarity threshold.
_COSINE_MARGIN = 1e-9


def assign_clusters(
    vectors: DataFrame, samples: Sequence[list[float]], min_cosine: float
) -> DataFrame:
    """Add each `vector`'s cluster id as `clump`, using centroids of a bounded list of `samples`."""
    unclustered_df = vectors.withColumn("clump", F.lit(NO_CLUSTER).cast("long"))
    if not samples:
        return unclustered_df
    centroids_by_dim = _compute_centroids(samples, min_cosine)
    get_centroids = broadcast_per_worker(vectors.sparkSession, lambda: centroids_by_dim)
    min_centroid_cosine = math.sqrt((1 + min_cosine) / 2) + _COSINE_MARGIN

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batch_by_dimension(batches):
            normalized = l2_normalize(batch["vector"])
            labels = np.full(batch.num_rows, NO_CLUSTER)
            if normalized.shape[1] in get_centroids():
                cluster_ids, centroids = get_centroids()[normalized.shape[1]]
                matches = normalized @ centroids.T >= min_centroid_cosine
                labels = np.where(
                    matches.any(axis=1), cluster_ids[matches.argmax(axis=1)], labels
                )
            yield batch.append_column("clump", pa.array(labels))

    return materialize(vectors.mapInArrow(assign, unclustered_df.schema.toNullable()))


def build_cluster_links(vectors: DataFrame) -> DataFrame:
    """Link each node `a` in a multi-node cluster to the cluster's minimum node `b`.

    The `links` column counts the rows that belong to the cluster's other nodes.
    """
    members = vectors.filter(F.col("clump") != NO_CLUSTER).select(
        "node", "copies", "clump"
    )
    clusters = members.groupBy("clump").agg(
        F.min("node").alias("b"), F.sum("copies").alias("rows")
    )
    return (
        members.join(F.broadcast(clusters), "clump")
        .select(
            F.col("node").alias("a"),
            "b",
            (F.col("rows") - F.col("copies")).alias("links"),
        )
        .filter(F.col("links") > 0)
    )


def _compute_centroids(
    samples: Sequence[list[float]], min_cosine: float
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Greedily cluster similar samples, returning cluster ids and unit centroids by dimension."""
    ids_by_dim = defaultdict(list)
    centroids_by_dim = {}
    for sample_id, sample in enumerate(samples):
        ids_by_dim[len(sample)].append(sample_id)
    for dim, ids in ids_by_dim.items():
        remaining = l2_normalize(pa.array([samples[sample_id] for sample_id in ids]))
        centroids = []
        while len(remaining):
            is_similar = np.append(True, remaining[1:] @ remaining[0] >= min_cosine)
            total = remaining[is_similar].sum(axis=0)
            remaining = remaining[~is_similar]
            centroids.append(total / np.linalg.norm(total))
        centroids_by_dim[dim] = np.array(ids[: len(centroids)]), np.array(centroids)
    return centroids_by_dim

"""Distributed connected components for graphs of any size."""

import math
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dewline.llm.hot_keys import salted_join
from dewline.llm.scratch import materialize_compact

LINKS_PER_TASK = 500_000


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in the edge list `links` (`a`, `b`) with its `component`'s minimum node.

    Each iteration contracts the graph. Tasks find local components in bounded partitions of the
    edges. A node seen by several tasks connects their roots, and only those roots enter the next
    iteration. Each edge is partitioned by one endpoint, chosen by a new hash every iteration, so
    even a path graph shrinks by a third each time. A high-degree node's edges are split across tasks.
    """
    levels = []
    for iteration in count():
        num_links = links.count()
        if levels and not num_links:
            break
        swap = F.xxhash64("a", F.lit(iteration)) > F.xxhash64("b", F.lit(iteration))
        partitioned_links = links.select(
            F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"),
            F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"),
        ).repartitionByRange(max(1, math.ceil(num_links / LINKS_PER_TASK)), "a", "b")
        # Sort so that task retries produce the same rows.
        local_roots = partitioned_links.sortWithinPartitions("a", "b").mapInArrow(
            _contract_graph, "node long, root long"
        )
        level = materialize_compact(
            local_roots.groupBy("node").agg(F.collect_set("root").alias("roots"))
        )
        levels.append(level.select("node", F.array_min("roots").alias("component")))
        links = (
            level.filter(F.size("roots") > 1)
            .select(F.array_min("roots").alias("a"), F.explode("roots").alias("b"))
            .filter(F.col("a") != F.col("b"))
        )

    result = levels.pop()
    for level in reversed(levels):
        final_labels = result.toDF("component", "final")
        sizes = materialize_compact(
            level.groupBy("component").agg(F.count("*").alias("copies"))
        )
        result = salted_join(level, final_labels, "component", sizes, "left").select(
            "node", F.coalesce("final", "component").alias("component")
        )
        result = materialize_compact(result)
    return result


def min_value_per_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """For each linked `node` in `nodes`, return its component's minimum `value` as `least`."""
    members = connected_components(links)
    component_stats = materialize_compact(
        members.join(nodes, "node")
        .groupBy("component")
        .agg(F.min("value").alias("least"), F.count("*").alias("copies"))
    )
    return salted_join(
        members, component_stats, "component", sizes=component_stats
    ).select("node", "least")


def roots(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Map nodes 0 to `size` - 1 to their component's minimum node.

    Runs an in-memory union-find over the edges (`a`, `b`).
    """
    parent = np.arange(size)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent


def _contract_graph(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, size = [], 0
    for batch in batches:
        buffer.append(batch)
        size += batch.num_rows
        if size >= 2 * LINKS_PER_TASK:
            yield _find_local_roots(pa.concat_batches(buffer))
            buffer, size = [], 0
    if buffer:
        yield _find_local_roots(pa.concat_batches(buffer))


def _find_local_roots(links: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.stack([links["a"], links["b"]]), return_inverse=True
    )
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots(len(nodes), *endpoints.reshape(2, -1))]}
    )

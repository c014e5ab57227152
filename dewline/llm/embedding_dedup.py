"""Find near-duplicate vectors by cosine similarity using E8 lattice LSH (`lattice`).

Identical vectors are deduplicated and counted. In every hash table, a vector is a *resident* of its
home cell and a *visitor* of both its home and probed cells. Each cell multiplies its visitors by
its residents in double precision. Hot cells are split into bounded-size tiles that are distributed
across all tasks. Instead of pairs, tiles return a link count per vector and a spanning forest. A
pair that collides in several tables is counted only in the first. Tight clusters in hot cells are
already known to be linked (`clumps`), so their members are compared only with non-members.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from dewline.llm.batches import iter_key_runs, get_task_count
from dewline.llm.clumps import NO_CLUSTER, build_cluster_links, assign_clusters
from dewline.llm.columns import indices
from dewline.llm.components import min_value_per_component, roots
from dewline.llm.hot_keys import salted_join
from dewline.llm.lattice import PROBES, LatticeHash, probes
from dewline.llm.scratch import materialize_compact
from dewline.llm.vectors import batch_by_dimension, to_scaled_matrix, l2_normalize
from dewline.operators.lookup import Lookup
from dewline.sources.folders import materialize

NUMBERS_PER_TASK = 16_000_000
# Only this many of the largest cells are searched for clusters. The rest are fully compared in tiles.
CELLS_WITH_CLUMPS = 1000
_CELL = ["size", "table", "cell"]
_TILE = [*_CELL, "tile"]


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    tile_side: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """Link and group rows (`vec_id`, `embedding`) with cosine similarity of at least `min_cosine`.

    Returns each row's `vec_id`, `n_links` (the number of other rows linked to it) and
    `component_id` (the minimum id in its connected component). No pair below `min_cosine` is
    linked. A pair exactly at the threshold is found with probability `recall`, more similar pairs
    with higher probability, and identical vectors always.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked; nor are vectors of different dimensions. Duplicate rows link to each other. A component's
    id is null only if all its ids are. Other columns are ignored, and empty input gives empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    validated = vectors.select(
        F.col("vec_id").cast("long"), _valid_embedding(vectors).alias("vector")
    )
    distinct = materialize_compact(
        validated.groupBy("vector")
        .agg(F.min("vec_id").alias("value"), F.count("vector").alias("copies"))
        .filter(F.col("copies") > 0)
    )
    num_vectors, num_elements = distinct.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("vector")))
    ).first()
    hashing = LatticeHash.tuned(num_vectors, min_cosine, recall, seed)
    # Assign ids directly on a scan; otherwise they could change when a lost task is retried.
    with_node_ids = distinct.withColumn("node", F.monotonically_increasing_id())
    schema = with_node_ids.withColumn("cells", F.lit(None).cast("array<long>")).schema
    hashed = materialize(
        with_node_ids.mapInArrow(partial(_assign_cells, hashing), schema)
    )
    distinct = assign_clusters(
        hashed, _sample_hot_cells(hashed, hashing, tile_side), min_cosine
    )

    num_shuffled_elements = (
        num_elements * hashing.tables * (1 + PROBES * hashing.blocks)
    )
    links = materialize(
        _tiled(distinct, hashing, tile_side)
        .repartition(
            get_task_count(
                vectors.sparkSession, num_shuffled_elements // NUMBERS_PER_TASK
            ),
            *_TILE,
        )
        .sortWithinPartitions("cell", *_TILE)
        .mapInArrow(
            partial(_verify_candidate_pairs, hashing, min_cosine),
            "a long, b long, links long",
        )
        .unionByName(build_cluster_links(distinct))
    )
    forest_edges = links.filter(F.col("a") != F.col("b")).select("a", "b")
    linked_nodes = materialize_compact(
        links.groupBy(F.col("a").alias("node"))
        .agg(F.sum("links").alias("links"))
        .join(
            min_value_per_component(distinct.select("node", "value"), forest_edges),
            "node",
        )
    )
    vector_results = distinct.join(linked_nodes, "node", "left")
    return salted_join(
        validated, vector_results, "vector", sizes=distinct, how="left"
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        F.coalesce("least", "value", "vec_id").alias("component_id"),
    )


def _valid_embedding(vectors: DataFrame) -> Column:
    """Return the embedding if finite and nonzero, else null. Keep floats to halve the shuffle."""
    data_type = vectors.select("embedding").schema[0].dataType
    is_float = isinstance(data_type, ArrayType) and data_type.elementType == FloatType()
    vector = F.col("embedding").cast("array<float>" if is_float else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    return F.when(is_finite & F.exists(vector, lambda x: x != 0), vector)


def _explode_cell_entries(distinct: DataFrame, hashing: LatticeHash) -> DataFrame:
    """Return one row per vector and cell, with `home` distinguishing home from probed cells."""
    cells_per_table = 1 + PROBES * hashing.blocks
    return distinct.select(
        "*", F.posexplode("cells").alias("place", "cell")
    ).withColumns(
        {
            "size": F.size("vector"),
            "table": F.floor(F.col("place") / cells_per_table),
            "home": F.col("place") % cells_per_table == 0,
        }
    )


def _sample_hot_cells(
    distinct: DataFrame, hashing: LatticeHash, threshold: int
) -> list[list[float]]:
    """Sample one resident by hash from each of the largest cells with over `threshold` residents."""
    sampled_node = F.min_by("node", F.xxhash64("vector", "table")).alias("node")
    largest_first = [F.desc("residents"), *_CELL]
    hot_cells = (
        _explode_cell_entries(distinct, hashing)
        .filter("home")
        .groupBy(_CELL)
        .agg(F.count("*").alias("residents"), sampled_node)
        .filter(F.col("residents") > threshold)
    )
    nodes = [
        row.node
        for row in hot_cells.orderBy(largest_first).limit(CELLS_WITH_CLUMPS).collect()
    ]
    vectors_by_node = dict(
        distinct.filter(F.col("node").isin(nodes)).select("node", "vector").collect()
    )
    return [vectors_by_node[node] for node in nodes]


def _tiled(distinct: DataFrame, hashing: LatticeHash, side: int) -> DataFrame:
    """Return one row per vector and tile, flagged as `visitor`, `resident` or both.

    A cell's tiles form a grid, with residents hash-partitioned across rows and visitors across
    columns. The last rows and columns are reserved for the cell's largest cluster, and the tiles
    where they intersect are skipped.
    """
    entries = _explode_cell_entries(distinct, hashing)
    grid_lookup = Lookup(materialize_compact(_plan_tile_grids(entries, side)), _CELL)
    in_largest_cluster = F.col("clump") == F.col("largest_clump")

    def get_axis_layout(name: str) -> tuple[Column, Column, Column]:
        """Return the row or column count, the vector's index, and how many to compare against."""
        num_other = F.coalesce(name, F.lit(1))
        num_cluster = F.zeroifnull(f"clump_{name}")
        num_buckets = F.greatest(
            F.when(in_largest_cluster, num_cluster).otherwise(num_other), F.lit(1)
        )
        index = F.when(in_largest_cluster, num_other).otherwise(0) + F.pmod(
            F.xxhash64("node"), num_buckets
        )
        return (
            num_other + num_cluster,
            index,
            num_other + F.when(in_largest_cluster, 0).otherwise(num_cluster),
        )

    (_, row, rows_to_compare), (width, column, columns_to_compare) = get_axis_layout(
        "rows"
    ), get_axis_layout("columns")
    visitor_tiles = F.transform(indices(rows_to_compare), lambda i: i * width + column)
    resident_columns = indices(F.when(F.col("home"), columns_to_compare))
    resident_tiles = F.transform(resident_columns, lambda i: row * width + i)
    tile = F.col("tile")
    return (
        grid_lookup.join(entries, "left")
        .withColumn("tile", F.explode(F.array_union(visitor_tiles, resident_tiles)))
        .select(
            *_TILE,
            "node",
            "copies",
            "clump",
            "vector",
            (tile % width == column).alias("visitor"),
            (F.col("home") & (F.floor(tile / width) == row)).alias("resident"),
        )
    )


def _plan_tile_grids(entries: DataFrame, side: int) -> DataFrame:
    """Compute each hot cell's grid row and column counts for its largest cluster and the rest."""
    counts = F.count("*").alias("visitors"), F.count_if("home").alias("residents")
    cluster_stats = F.when(
        F.col("clump") != NO_CLUSTER, F.struct("visitors", "residents", "clump")
    )
    cell_stats = (
        entries.groupBy(*_CELL, "clump")
        .agg(*counts)
        .groupBy(_CELL)
        .agg(
            F.sum("visitors").alias("visitors"),
            F.sum("residents").alias("residents"),
            F.max(cluster_stats).alias("largest"),
        )
    )

    def get_axis_sizes(name: str, count_col: str) -> list[Column]:
        cluster_size = F.zeroifnull(f"largest.{count_col}")
        num_other = F.ceil((F.col(count_col) - cluster_size) / side)
        return [
            num_other.alias(name),
            F.ceil(cluster_size / side).alias(f"clump_{name}"),
        ]

    return cell_stats.filter(F.col("visitors") > side).select(
        *_CELL,
        F.col("largest.clump").alias("largest_clump"),
        *get_axis_sizes("rows", "residents"),
        *get_axis_sizes("columns", "visitors"),
    )


def _assign_cells(
    hashing: LatticeHash, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batch_by_dimension(batches):
        unit_vectors = l2_normalize(batch["vector"])
        cells = np.hstack(
            [hashing.cells(unit_vectors, table) for table in range(hashing.tables)]
        )
        offsets = np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32)
        yield batch.append_column(
            "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
        )


def _verify_candidate_pairs(
    hashing: LatticeHash, min_cosine: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's linked vectors `a` with their tile-local `links` count and root `b`."""
    for tile in _iter_complete_tiles(batches):
        visitors, residents = (
            np.flatnonzero(tile[role].to_numpy(zero_copy_only=False))
            for role in ("visitor", "resident")
        )
        if not len(residents):
            continue
        nodes, copies, clusters = (
            tile[name].to_numpy() for name in ("node", "copies", "clump")
        )
        matrix, norms = to_scaled_matrix(tile["vector"])
        dot_products = matrix[visitors] @ matrix[residents].T
        a, b = np.nonzero(
            dot_products / np.outer(norms[visitors], norms[residents]) >= min_cosine
        )
        a, b = visitors[a], residents[b]
        already_counted = (a == b) | (
            (clusters[a] == clusters[b]) & (clusters[a] != NO_CLUSTER)
        )
        a, b = a[~already_counted], b[~already_counted]

        current_table = tile["table"][0].as_py()
        for table in range(current_table + 1):
            if not len(a):
                break
            is_endpoint = np.bincount(np.append(a, b), minlength=len(nodes)) > 0
            cells = hashing.cells(matrix[is_endpoint] / norms[is_endpoint, None], table)
            endpoint_index = np.cumsum(is_endpoint) - 1
            cells_a = cells[endpoint_index[a]]
            cells_b = cells[endpoint_index[b]]
            if table < current_table:
                is_duplicate_pair = probes(cells_a, cells_b) | probes(cells_b, cells_a)
            else:
                is_duplicate_pair = probes(cells_b, cells_a) & (nodes[a] > nodes[b])
            a = a[~is_duplicate_pair]
            b = b[~is_duplicate_pair]

        if len(a):
            link_counts = np.bincount(
                np.append(a, b), copies[np.append(b, a)], len(nodes)
            )
            columns = {
                "a": nodes,
                "b": nodes[roots(len(nodes), a, b)],
                "links": link_counts.astype(int),
            }
            yield pa.record_batch(columns).filter(link_counts > 0)


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted batches into one batch per tile, skipping single-row tiles except the last."""
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        *complete_runs, (last_start, _) = iter_key_runs(
            *(batch[name].to_numpy() for name in _TILE)
        )
        yield from (
            batch.slice(start, end - start)
            for start, end in complete_runs
            if end - start > 1
        )
        pending = [batch.slice(last_start)]
    yield from pending

"""K-means clustering of all readings into typical temperature and humidity regimes."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dewline.functions.measures import is_plausible
from dewline.schemas import MEASURES
from dewline.sources.folders import materialize
from dewline.sources.tables import Tables

SEED_GRID = 128
SEED_TRIALS = 16
MAX_STEPS = 100

Point = tuple[float, float]


def climate_regimes(
    spark: SparkSession,
    data_dir: str,
    regimes: int = 6,
    tolerance: float = 0.005,
    seed: int = 0,
) -> DataFrame:
    """Cluster the plausible readings, scaling each measure by its standard deviation.

    Identical readings are aggregated into one weighted point. Centroids are initialized from a
    fixed-size grid, then updated on all points until each is within `tolerance` of its cluster mean.
    """
    readings = Tables(spark, data_dir).readings().filter(is_plausible(*MEASURES))
    points = materialize(readings.groupBy(*MEASURES).agg(F.count("*").alias("weight")))
    total_readings = points.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    centroids, scale = [(0.0, 0.0)], (1.0, 1.0)
    if total_readings:
        scale, grid = _compute_scale_and_grid(points)
        initial_centroids = _init_centroids(grid, scale, regimes, seed)
        centroids = _fit_kmeans(points, initial_centroids, scale, regimes, tolerance)

    centroid = F.element_at(
        F.lit([list(point) for point in centroids]), F.col("regime")
    )
    return _summarize_clusters(points, centroids, scale).select(
        "regime",
        centroid[0].alias("temperature"),
        centroid[1].alias("humidity"),
        "readings",
        "squared_distance",
        F.lit(total_readings).cast("long").alias("total_readings"),
    )


def _fit_kmeans(
    points: DataFrame,
    centroids: list[Point],
    scale: Point,
    num_clusters: int,
    tolerance: float,
) -> list[Point]:
    """Run Lloyd's algorithm, reseeding missing or empty clusters at the farthest point."""
    for _ in range(MAX_STEPS):
        while len(centroids) < num_clusters:
            candidates = _assign_nearest_centroid(points, centroids, scale).filter(
                F.col("distance") > 0
            )
            farthest = (
                candidates.orderBy(F.desc("distance"), *MEASURES)
                .select(*MEASURES)
                .first()
            )
            if farthest is None:
                break
            centroids = [*centroids, tuple(farthest)]
        centroids = sorted(centroids)
        clusters = sorted(
            _summarize_clusters(points, centroids, scale)
            .select("regime", *MEASURES)
            .collect()
        )
        means = [(cluster["temperature"], cluster["humidity"]) for cluster in clusters]
        if len(means) == len(centroids):
            centroid_shifts = np.linalg.norm(
                (np.array(means) - centroids) / scale, axis=1
            )
            if centroid_shifts.max() <= tolerance:
                return centroids
        centroids = means
    raise RuntimeError(f"the centres did not settle within {MAX_STEPS} steps")


def _assign_nearest_centroid(
    points: DataFrame, centroids: list[Point], scale: Point
) -> DataFrame:
    """Add the nearest centroid's 1-based index (lowest on ties) and the squared distance to it."""

    def squared_distance(centroid: Point) -> Column:
        dx, dy = (
            (F.col(name) - coord) / stddev
            for name, coord, stddev in zip(MEASURES, centroid, scale)
        )
        return dx * dx + dy * dy

    with_distances = points.withColumn(
        "distances", F.array(*map(squared_distance, centroids))
    )
    min_distance = F.array_min("distances")
    regime = F.array_position("distances", min_distance).cast("int")
    return with_distances.withColumns({"regime": regime, "distance": min_distance})


def _summarize_clusters(
    points: DataFrame, centroids: list[Point], scale: Point
) -> DataFrame:
    by_regime = _assign_nearest_centroid(points, centroids, scale).groupBy("regime")
    return by_regime.agg(
        *[_mean(F.col(name)).alias(name) for name in MEASURES],
        F.sum("weight").alias("readings"),
        F.sum(F.col("weight") * F.col("distance")).alias("squared_distance"),
    )


def _mean(value: Column) -> Column:
    return F.sum(F.col("weight") * value) / F.sum("weight")


def _compute_scale_and_grid(points: DataFrame) -> tuple[Point, np.ndarray]:
    """Return each measure's scale, and the centroid and weight of each non-empty seed grid cell."""
    means, widths = points.agg(
        F.array(*[_mean(F.col(name)) for name in MEASURES]),
        F.array(*[F.max(name) - F.min(name) for name in MEASURES]),
    ).first()
    variances = [
        _mean((F.col(name) - mean) ** 2) for name, mean in zip(MEASURES, means)
    ]
    stddevs = points.agg(*map(F.sqrt, variances)).first()
    scale = tuple(
        stddev if width and stddev else 1.0 for stddev, width in zip(stddevs, widths)
    )

    cell_sizes = [(width or 1) / SEED_GRID for width in widths]
    cell_keys = [
        F.floor(F.col(name) / cell_size)
        for name, cell_size in zip(MEASURES, cell_sizes)
    ]
    summary = F.array(*[_mean(F.col(name)) for name in MEASURES], F.sum("weight"))
    cells = sorted(points.groupBy(*cell_keys).agg(summary).collect())
    return scale, np.array([row[-1] for row in cells])


def _init_centroids(
    grid: np.ndarray, scale: Point, num_clusters: int, seed: int
) -> list[Point]:
    """Pick the best of several k-means++ runs on the grid, as one run may hit a poor local optimum."""
    rng = np.random.default_rng(seed)
    cells, weights = grid[:, :2] / scale, grid[:, 2]

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return np.square(cells[:, None] - centroids).sum(axis=2)

    def run_trial() -> np.ndarray:
        centroids = np.empty((0, 2))
        sampling_weights = weights
        while len(centroids) < num_clusters and sampling_weights.any():
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centroids).min(axis=1)
        for _ in range(MAX_STEPS):
            labels = squared_distances(centroids).argmin(axis=1)
            member_weights = (labels == np.unique(labels)[:, None]) * weights
            prev_centroids = centroids
            centroids = (
                member_weights @ cells / member_weights.sum(axis=1, keepdims=True)
            )
            if np.array_equal(prev_centroids, centroids):
                break
        return centroids

    trials = [run_trial() for _ in range(SEED_TRIALS)]
    best_centroids = min(
        trials, key=lambda centroids: weights @ squared_distances(centroids).min(axis=1)
    )
    return [tuple(centroid) for centroid in (best_centroids * scale).tolist()]

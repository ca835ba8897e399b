"""Cluster documents with MLlib k-means on their L2-normalized embeddings."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from undertone.functions.vectors import unit
from undertone.operators.model import LsaModel
from undertone.sources.workspace import materialize

# Points are rounded to seven decimals, so that floating-point noise does not make them distinct.
POINT_SCALE = 10**7
# KMeans stops once no centroid moves further than this.
INITIAL_TOLERANCE = 2e-3
MAX_ATTEMPTS = 8


def cluster_documents(
    model: LsaModel, n_clusters: int, max_misassigned_rate: float = 0.005
) -> DataFrame:
    """Return each document's zero-based ``cluster`` and ``squared_distance`` to its centroid.

    Documents whose embedding cannot be normalized are dropped. No cluster is empty, so there are
    fewer than ``n_clusters`` only if there are fewer distinct points, and the fraction of documents
    closer to another centroid is at most ``max_misassigned_rate``. KMeans guarantees neither, so it
    is retried as needed with a new seed, more initialization steps and a tighter tolerance.
    """
    normalized = model.documents.withColumn("point", unit("embedding")).drop(
        "embedding"
    )
    points = materialize(normalized).filter("point IS NOT NULL")
    other_cols = points.drop("point").columns
    rounded = F.expr(
        f"transform(point, x -> rint(x * {POINT_SCALE}) / {POINT_SCALE} + 0)"
    )
    k = points.select(rounded).distinct().limit(n_clusters).count()
    if k < 2:
        return points.selectExpr(*other_cols, "0 AS cluster", "0D AS squared_distance")

    features = points.withColumn("features", array_to_vector(rounded))
    for attempt in range(MAX_ATTEMPTS):
        params = {
            "seed": attempt,
            "initSteps": 2 + attempt,
            "tol": INITIAL_TOLERANCE / 10**attempt,
        }
        kmeans = KMeans(k=k, maxIter=500, predictionCol="cluster", **params).fit(
            features
        )
        assigned = _with_distances(
            kmeans.transform(features).drop("features"), model.space.rank
        )
        n_nonempty, misassigned_rate = assigned.selectExpr(
            "count(DISTINCT cluster)", "avg(int(squared_distance > nearest + 1e-12))"
        ).first()
        if n_nonempty == k and misassigned_rate <= max_misassigned_rate:
            return assigned.select(*other_cols, "cluster", "squared_distance")
    raise ArithmeticError(f"The clusters did not settle in {MAX_ATTEMPTS} attempts.")


def _with_distances(assigned: DataFrame, width: int) -> DataFrame:
    """Add each point's ``squared_distance`` to its own centroid and to the ``nearest`` one."""
    mean_sql = ", ".join(f"avg(point[{i}])" for i in range(width))
    centroids = assigned.groupBy("cluster").agg(F.expr(f"array({mean_sql}) AS mean"))
    centroid_map = centroids.selectExpr(
        "map_from_entries(collect_list(struct(cluster, mean)))"
    ).scalar()
    dist_sql = "aggregate(zip_with(point, mean, (x, y) -> x - y), 0D, (total, d) -> total + d * d)"
    distances = assigned.withColumn("means", centroid_map).selectExpr(
        *assigned.drop("point").columns,
        f"transform_values(means, (_, mean) -> {dist_sql}) AS to",
    )
    return materialize(
        distances.selectExpr(
            "* EXCEPT (to)",
            "to[cluster] AS squared_distance",
            "array_min(map_values(to)) nearest",
        )
    )

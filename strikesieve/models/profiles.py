"""Feature scaling and k-means clustering of companies by risk, liquidity ratios and growth."""

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikesieve.operators.execution import materialize
from strikesieve.sources.feed import latest_answers
from strikesieve.sources.stored import Table

FEATURE_COLUMNS = ("overallrisk", "quickratio", "currentratio", "revenuegrowth")
_FEATURE_VECTOR_SQL = f"array({', '.join(FEATURE_COLUMNS)})"
# Clustering has converged once at most this fraction of companies would be reassigned.
_MAX_REASSIGNED_FRACTION = 0.01
_MAX_ITERATIONS = 100
_MODEL_SCHEMA = "axis_means array<double>, axis_deviations array<double>, centres array<array<double>>, means array<array<double>>"

Point = list[float]


def build_company_profiles(feed_df: DataFrame) -> DataFrame:
    """Return the symbols whose latest response has all four features, materialized for reuse in later passes."""
    complete_df = latest_answers(feed_df, FEATURE_COLUMNS).dropna(
        subset=FEATURE_COLUMNS
    )
    return materialize(
        complete_df.selectExpr(
            "symbol",
            *(f"double({feature}) AS {feature}" for feature in FEATURE_COLUMNS),
        )
    )


@dataclass(frozen=True)
class Scaling:
    """Standardizes each feature to zero mean and unit variance. Constant features are mapped to 0."""

    means: Point
    deviations: Point

    @classmethod
    def of(cls, profiles_df: DataFrame) -> "Scaling":
        means_sql = ", ".join(
            f"coalesce(avg({feature}), 0)" for feature in FEATURE_COLUMNS
        )
        stddevs_sql = ", ".join(
            f"if(min({feature}) < max({feature}), stddev_pop({feature}), 0)"
            for feature in FEATURE_COLUMNS
        )
        return cls(
            *profiles_df.selectExpr(
                f"array({means_sql})", f"array({stddevs_sql})"
            ).first()
        )

    def apply(self, profiles_df: DataFrame) -> DataFrame:
        return profiles_df.withColumns(
            {
                feature: (F.col(feature) - mean) / stddev if stddev else F.lit(0.0)
                for feature, mean, stddev in zip(
                    FEATURE_COLUMNS, self.means, self.deviations
                )
            }
        )


def _squared_distances(centroids: list[Point]) -> Column:
    def squared_distance_sql(centroid: Point) -> str:
        return " + ".join(
            f"pow({feature} - ({value!r}D), 2)"
            for feature, value in zip(FEATURE_COLUMNS, centroid)
        )

    return F.expr(
        f"CAST(array({', '.join(map(squared_distance_sql, centroids))}) AS ARRAY<DOUBLE>)"
    )


def _assign_nearest_centroid(
    points_df: DataFrame, centroids: list[Point], output_column: str = "cluster"
) -> DataFrame:
    distances_df = points_df.withColumn("_squares", _squared_distances(centroids))
    nearest = {
        output_column: F.expr("array_position(_squares, array_min(_squares)) - 1"),
        "gap": F.array_min("_squares"),
    }
    return distances_df.withColumns(nearest).drop("_squares")


def _reassigned_fraction(assigned_df: DataFrame, means: list[Point]) -> float:
    return (
        _assign_nearest_centroid(assigned_df, means, "moved_to")
        .selectExpr("avg(int(moved_to != cluster))")
        .first()[0]
    )


def _refine_centroids(
    points_df: DataFrame, centroids: list[Point], k: int
) -> tuple[list[Point], list[Point]]:
    """Refine centroids until k clusters are non-empty (if the data allows) and the assignments have converged.

    Returns the centroids used for assignment and the means of the resulting clusters.
    """
    mean_sql = (
        f"array({', '.join(f'avg({feature})' for feature in FEATURE_COLUMNS)}) AS mean"
    )
    for _ in range(_MAX_ITERATIONS):
        assigned_df = _assign_nearest_centroid(points_df, centroids)
        stats_df = assigned_df.groupBy("cluster").agg(
            F.expr(mean_sql),
            F.expr(f"max((gap, {_FEATURE_VECTOR_SQL} AS point)) AS farthest"),
        )
        clusters = sorted(stats_df.collect())
        means = [cluster.mean for cluster in clusters]
        farthest = max(cluster.farthest for cluster in clusters)
        if len(clusters) < len(centroids):
            centroids = [centroids[cluster.cluster] for cluster in clusters]
        elif len(clusters) < k and farthest.gap > 0:
            centroids = [*centroids, farthest.point]
        elif _reassigned_fraction(assigned_df, means) > _MAX_REASSIGNED_FRACTION:
            centroids = means
        else:
            return centroids, means
    raise RuntimeError("the clusters didn't settle")


def fit_clusters(
    profiles_df: DataFrame, model_table: Table, k: int = 8, seed: int = 1
) -> None:
    """Fit k risk profiles with k-means, and overwrite `model_table` with one row of scaling parameters and centroids."""
    scaling = Scaling.of(profiles_df)
    scaled_df = scaling.apply(profiles_df)
    centroids = means = []
    if not profiles_df.isEmpty():
        vectors_df = VectorAssembler(
            inputCols=list(FEATURE_COLUMNS), outputCol="features"
        ).transform(scaled_df)
        kmeans_model = KMeans(k=k, seed=seed, maxIter=50, tol=0.02).fit(vectors_df)
        centroids, means = _refine_centroids(
            scaled_df,
            [centroid.tolist() for centroid in kmeans_model.clusterCenters()],
            k,
        )
    row = (scaling.means, scaling.deviations, centroids, means)
    model_table.replace(profiles_df.sparkSession.createDataFrame([row], _MODEL_SCHEMA))


def assign_clusters(profiles_df: DataFrame, model_table: Table) -> DataFrame:
    """Return each company's `cluster` under the stored model, and its `distance` to that cluster's mean."""
    model = model_table.read().first()
    assigned_df = _assign_nearest_centroid(
        Scaling(model.axis_means, model.axis_deviations).apply(profiles_df),
        model.centres,
    )
    distance = F.sqrt(F.get(_squared_distances(model.means), F.expr("int(cluster)")))
    return assigned_df.select("symbol", "cluster", distance.alias("distance"))

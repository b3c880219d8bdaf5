"""Cluster companies by how their stock responds to guidance raises and cuts."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwake.plans.study import abnormal_return_at
from tickwake.workspace import materialize

# Maps each feature column to the revision type and window of the median return it holds.
PROFILE_FEATURES = {
    "raise_1": ("raised", 1),
    "raise_20": ("raised", 20),
    "cut_1": ("lowered", 1),
    "cut_20": ("lowered", 20),
}
PROFILE_WINDOWS = sorted({window for _, window in PROFILE_FEATURES.values()})

# K-means has converged once at most this fraction of profiles is closer to another centroid.
_CONVERGENCE_TOLERANCE = 0.001

Centroids = Sequence[Sequence[float]]


def reaction_profiles(figures: DataFrame) -> DataFrame:
    """Compute the :data:`PROFILE_FEATURES` for every ticker that has all four medians.

    Returns are first aggregated into frequencies. A company has at most one distinct return per
    window and calendar day, so memory use stays low regardless of how many metrics it has.
    """
    returns = [
        F.when(
            F.col("revision_type") == revision_type, abnormal_return_at(window)
        ).alias(name)
        for name, (revision_type, window) in PROFILE_FEATURES.items()
    ]
    frequencies_df = (
        figures.select("ticker", *returns)
        .unpivot("ticker", list(PROFILE_FEATURES), "feature", "value")
        .groupBy("ticker", "feature", "value")
        .agg(F.count("value").alias("copies"))
    )
    feature_window = Window.partitionBy("ticker", "feature")
    cumulative_df = frequencies_df.withColumns(
        {
            "up_to": F.sum("copies").over(feature_window.orderBy("value")),
            "total": F.sum("copies").over(feature_window),
        }
    )
    lower_median = F.min(F.when(F.col("up_to") * 2 >= F.col("total"), F.col("value")))
    upper_median = F.min(F.when(F.col("up_to") * 2 > F.col("total"), F.col("value")))
    median = ((lower_median + upper_median) / 2).cast("double")
    return (
        cumulative_df.groupBy("ticker")
        .pivot("feature", list(PROFILE_FEATURES))
        .agg(median)
        .dropna()
    )


def cluster_profiles(
    profiles_df: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Add a k-means ``cluster`` column, numbered from 0 in order of each cluster's first ticker.

    Clusters are never empty. There are fewer than requested only if distinct profiles are too few.
    """
    profiles_df = materialize(profiles_df)
    num_clusters = (
        profiles_df.select(*PROFILE_FEATURES).distinct().limit(num_clusters).count()
    )
    if num_clusters < 2:
        return profiles_df.withColumn("cluster", F.lit(0))
    features_df = VectorAssembler(
        inputCols=list(PROFILE_FEATURES), outputCol="features"
    ).transform(profiles_df)
    # An outlier can consume an entire initialization step, so use more steps than clusters.
    model = KMeans(
        k=num_clusters, initSteps=num_clusters + 1, maxIter=40, tol=0, seed=seed
    ).fit(features_df)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    return run_kmeans_to_convergence(profiles_df, centres, num_clusters)


def run_kmeans_to_convergence(
    profiles_df: DataFrame, centres: Centroids, num_clusters: int
) -> DataFrame:
    """Run k-means from arbitrary initial ``centres`` until convergence is verified.

    A missing or empty cluster is seeded with the profile farthest from its nearest centroid. Each
    iteration lowers the within-cluster sum of squares, which guarantees termination.
    ``profiles_df`` should be stored or materialized.
    """
    profile = F.array(*PROFILE_FEATURES)
    while True:
        assigned_df = profiles_df.withColumn("cluster", _nearest(centres))
        aggregates = F.min("ticker").alias("first"), F.array(
            *map(F.avg, PROFILE_FEATURES)
        ).alias("mean")
        clusters = sorted(
            assigned_df.groupBy("cluster").agg(*aggregates).collect(),
            key=lambda row: row.first,
        )
        centres = [row.mean for row in clusters]
        distances = _squared_distances(centres)
        if len(clusters) < num_clusters:
            farthest_point = F.max(
                F.struct(F.array_min(distances), profile.alias("profile"))
            )
            centres.append(profiles_df.agg(farthest_point["profile"]).first()[0])
            continue
        cluster_id = (
            F.array_position(F.lit([row.cluster for row in clusters]), F.col("cluster"))
            - 1
        )
        relabeled_df = assigned_df.withColumn("cluster", cluster_id.cast("int"))
        is_misassigned = F.array_min(distances) < F.get(distances, "cluster")
        if (
            relabeled_df.agg(F.avg(is_misassigned.cast("int"))).first()[0]
            <= _CONVERGENCE_TOLERANCE
        ):
            return relabeled_df


def _squared_distances(centres: Centroids) -> Column:
    distance_exprs = [
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in zip(PROFILE_FEATURES, centre)
        )
        for centre in centres
    ]
    return F.expr(f"array({', '.join(distance_exprs)})")


def _nearest(centres: Centroids) -> Column:
    distances = _squared_distances(centres)
    return F.array_position(distances, F.array_min(distances))

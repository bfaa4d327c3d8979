"""K-means clustering of intraday volume profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    get,
    lit,
    sqrt,
    when,
)

from wickline.functions.clock import trade_date
from wickline.plans.scratch import materialize, scratch_scope
from wickline.sources.store import Store

SESSION_HOURS = tuple(range(9, 16))
SESSIONS_TABLE = "session_groups"
CLUSTERS_TABLE = "group_profiles"


def volume_profiles(bars: DataFrame) -> DataFrame:
    """Compute ``profile``, each hour's share of session volume, per series and trade date.

    Only sessions with volume in all ``SESSION_HOURS`` are included.
    """
    hour_cols = [f"hour_{hour}" for hour in SESSION_HOURS]
    return (
        bars.filter((col("volume") > 0) & F.hour("ts").isin(*SESSION_HOURS))
        .withColumn("hour", F.hour("ts"))
        .groupBy("series", trade_date().alias("trade_date"))
        .agg(
            F.sum("volume").alias("day_volume"),
            *(
                F.sum(when(col("hour") == hour, col("volume"))).alias(name)
                for hour, name in zip(SESSION_HOURS, hour_cols)
            ),
        )
        .dropna(subset=hour_cols)
        .withColumn(
            "profile", array(*(col(name) / col("day_volume") for name in hour_cols))
        )
        .drop(*hour_cols)
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_restarts: int = 5
) -> DataFrame:
    """Add ``cluster_no`` from the lowest-cost of ``n_restarts`` k-means runs."""
    if profiles.isEmpty():
        return profiles.withColumn("cluster_no", lit(0))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=n_clusters, maxIter=100, tol=1e-6, predictionCol="cluster_no")
    models = (
        kmeans.fit(features_df, {kmeans.seed: seed}) for seed in range(n_restarts)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features_df).drop("features")


def build_session_clusters(
    bars: DataFrame, output_path: str, n_clusters: int = 4
) -> DataFrame:
    """Write each cluster's centroid and size, and each session's cluster and centroid distance.

    Returns the sessions table.
    """
    store = Store(bars.sparkSession, output_path)
    hour_indices = range(len(SESSION_HOURS))
    with scratch_scope():
        clustered = cluster_profiles(materialize(volume_profiles(bars)), n_clusters)
        centroid = array(*(avg(get("profile", i)) for i in hour_indices))
        centroids = clustered.groupBy("cluster_no").agg(
            count("*").alias("n_sessions"), centroid.alias("mean_profile")
        )
        store.replace(CLUSTERS_TABLE, centroids)
        diffs = (get("profile", i) - get("mean_profile", i) for i in hour_indices)
        distance = sqrt(sum(diff * diff for diff in diffs))
        centroid_lookup = broadcast(store.read(CLUSTERS_TABLE))
        sessions = clustered.join(centroid_lookup, "cluster_no").select(
            "series",
            "trade_date",
            "day_volume",
            "cluster_no",
            distance.alias("distance"),
        )
        store.replace(SESSIONS_TABLE, sessions)
    store.commit()
    return store.read(SESSIONS_TABLE)

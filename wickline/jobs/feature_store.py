"""Per-bar feature tables that are stored separately and joined without a shuffle.

All tables in a feature store are bucketed and sorted by series and time, with one file per bucket.
Each table is shuffled once, on write, and any of them can then be joined bucket by bucket. Because
the timestamp is part of the bucket key, a high-volume series is spread across all buckets.

Spark only reads bucketing metadata from its catalog. Each written version of a table is therefore
registered as an external table, which any session recreates when it reads the store. The join also
skips its sort if ``spark.sql.legacy.bucketedTableScan.outputOrdering`` is enabled.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs.layout import resolve_immutable_setting
from wickline.jobs.transaction import transaction
from wickline.operators.joins import join_bar_features
from wickline.schemas import BAR_KEY, require_columns
from wickline.sources.filesystem import Folder
from wickline.sources.store import Store

_BUCKETS_KEY = "feature_buckets"


def write_features(
    features_df: DataFrame, store_dir: str, name: str, buckets: int | None = None
) -> None:
    """Write a table with one row per ``series`` and ``ts``, overwriting any of the same name.

    The number of ``buckets`` is fixed by the first table written to the store. It defaults to the
    session's number of shuffle partitions.
    """
    require_columns(features_df, BAR_KEY, "the features")
    spark = features_df.sparkSession
    with transaction(spark, store_dir) as store:
        default_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_buckets = resolve_immutable_setting(
            store, _BUCKETS_KEY, buckets, default_buckets
        )
        # Spark uses the same hash for partitioning and bucketing, so each task writes one file.
        writer = (
            features_df.repartition(n_buckets, *BAR_KEY)
            .write.bucketBy(n_buckets, *BAR_KEY)
            .sortBy(*BAR_KEY)
        )

        def save_table(path: str) -> None:
            writer.saveAsTable(
                _catalog_name(path), "parquet", path=Folder(spark, path).url()
            )

        store.replace(name, features_df, save_table)


def read_features(spark: SparkSession, store_dir: str, *names: str) -> DataFrame:
    """Inner join the named feature tables, or all of them by default, on the bar key.

    If a column name appears in several tables, the first table's column is kept.
    """
    store = Store(spark, store_dir)
    if _BUCKETS_KEY not in store.notes:
        raise KeyError(f"the store at {store.root} has no features")
    return reduce(
        join_bar_features,
        (_read_bucketed_table(store, name) for name in names or store),
    )


def _read_bucketed_table(store: Store, name: str) -> DataFrame:
    [path] = store.paths(name)
    bucket_columns = ", ".join(BAR_KEY)
    location = Folder(store.spark, path).url().replace("\\", "\\\\").replace("'", r"\'")
    store.spark.sql(f"""CREATE TABLE IF NOT EXISTS {_catalog_name(path)}
        ({store.read(name, []).schema.toNullable().toDDL()}) USING parquet
        CLUSTERED BY ({bucket_columns}) SORTED BY ({bucket_columns}) INTO {store.notes[_BUCKETS_KEY]} BUCKETS
        LOCATION '{location}'""")
    return store.spark.table(_catalog_name(path))


def _catalog_name(path: str) -> str:
    return f"wickline_features_{path.rpartition('/')[2]}"

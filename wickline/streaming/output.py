"""Read and write streaming results whose most recent rows may still change.

Final rows are appended to a job's table exactly once and never updated. The rest go to a small
provisional table that every micro-batch overwrites.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import when

from wickline.sources.store import Store


def write_results(
    store: Store, table: str, df: DataFrame, is_final: Column
) -> DataFrame:
    """Append final rows to ``table`` and return them; the rest overwrite its provisional table."""
    provisional_table = _provisional_table_name(table)
    store.forget(provisional_table)
    target_table = when(is_final, table).otherwise(provisional_table)
    partition_label = store.route(
        df, target_table, dict.fromkeys([table, provisional_table], df.columns)
    )
    return store.read(table, [partition_label])


def read_results(spark: SparkSession, store_dir: str, table: str) -> DataFrame:
    """Read a job's final and provisional rows, i.e. the full result if the feed ended now."""
    store = Store(spark, store_dir)
    return store.read(table).unionByName(store.read(_provisional_table_name(table)))


def _provisional_table_name(table: str) -> str:
    return f"{table}_provisional"

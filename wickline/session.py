"""SparkSession configuration for the CLI. The library itself works with any session."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The indicator table generates more classes than the default codegen cache holds (100).
    # Without these two settings, every streaming micro-batch would recompile them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Let joins between bucketed feature tables reuse the sort order of their files.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Bars compress well and are expensive to process per byte, so even small inputs benefit
    # from more partitions.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.files.openCostInBytes": "1m",
}


def session_builder(app_name: str = "wickline") -> SparkSession.Builder:
    """Return a builder that leaves the master, memory and partition counts to ``spark-submit``."""
    return SparkSession.builder.appName(app_name).config(map=_SPARK_CONF)

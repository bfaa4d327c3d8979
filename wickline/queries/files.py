"""Queries that read or write CSV files."""

from pyspark.sql import DataFrame, SparkSession

from wickline.jobs import export, ingest, publish
from wickline.plans.scratch import create_workspace
from wickline.queries import inputs
from wickline.queries import sql_parts as sql
from wickline.sources.tables import read_table
from wickline.sources.vendor_csv import infer_column_types

_INDICATORS_FROM_FILES = (
    sql.ACCEPTED_CTE,
    sql.prepared_cte("accepted"),
    sql.market_cte(),
    sql.INDICATORS_CTE,
)


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the vendor's CSV files into a typed bar table, quarantining malformed lines."""
    workspace = create_workspace(spark, "csv-scan")
    csv_dir = inputs.restore_csv_files(spark, data_dir, workspace)
    return ingest.load_csv(spark, csv_dir, f"{workspace}/store")


CSV_SCAN_SQL = sql.build_statement(sql.ACCEPTED_CTE, "SELECT * FROM accepted")


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV file's column types and flag drift from the bar schema."""
    return infer_column_types(read_table(spark, data_dir, "bar_lines"))


CSV_SCHEMA_INFERENCE_SQL = sql.build_statement(
    sql.FIELDS_CTE,
    """
    SELECT file_name,
           ['ts', 'symbol', 'instrument_type', 'open', 'high', 'low', 'close', 'volume',
            'open_interest'][place] AS column_name,
           count(text) AS n_values, count(line_no) - count(text) AS n_empty,
           CASE n_values WHEN 0 THEN 'string'
                         WHEN count_if(is_bigint) THEN 'bigint'
                         WHEN count_if(is_double) THEN 'double'
                         WHEN count_if(is_timestamp) THEN 'timestamp'
                         ELSE 'string' END AS inferred_type,
           n_values > 0 AND CASE WHEN place = 1 THEN inferred_type <> 'timestamp'
                                 WHEN place <= 3 THEN false
                                 WHEN place <= 7 THEN inferred_type NOT IN ('bigint', 'double')
                                 ELSE inferred_type <> 'bigint' END AS drifted
    FROM (SELECT DISTINCT file_name, unnest(range(1, 10)) AS place FROM bar_lines)
    LEFT JOIN fields USING (file_name, place) GROUP BY file_name, place
    """,
)


def csv_to_indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the indicator table from the vendor's CSV files."""
    workspace = create_workspace(spark, "csv-indicators")
    csv_dir = inputs.restore_csv_files(spark, data_dir, workspace)
    return publish.build_indicator_table_from_csv(spark, csv_dir, f"{workspace}/store")


CSV_TO_INDICATOR_TABLE_SQL = sql.build_statement(
    *_INDICATORS_FROM_FILES, sql.INDICATOR_TABLE_SELECT
)


def csv_to_instrument_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the benchmark index's chart data from the vendor's CSV files."""
    csv_dir = inputs.restore_csv_files(
        spark, data_dir, create_workspace(spark, "csv-chart")
    )
    return publish.instrument_chart_from_csv(spark, csv_dir, inputs.BENCHMARK_SERIES)


CSV_TO_INSTRUMENT_CHART_SQL = sql.build_statement(
    *_INDICATORS_FROM_FILES,
    f"{sql.CHART_SELECT} WHERE series = '{inputs.BENCHMARK_SERIES}' ORDER BY ts",
)


def sorted_bar_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export market bars to sorted CSV files with row numbers, then read them back."""
    export_dir = f"{create_workspace(spark, 'export')}/bars"
    export.export_sorted_csv(inputs.load_market_bars(spark, data_dir), export_dir)
    return export.read_export(spark, export_dir)


SORTED_BAR_EXPORT_SQL = sql.build_statement(
    sql.MARKET_CTE,
    f"""
    SELECT row_number() OVER (ORDER BY series, ts) AS row_no, series, ts,
           row_number() OVER ({sql.SERIES_WINDOW}) AS bar_index, {sql.VALUE_COLUMNS}
    FROM market
    """,
)

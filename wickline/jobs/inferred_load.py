"""Load CSV batches into one typed table, with schema inference and type widening.

Each column gets the first of the ``FIELD_TYPES`` that fits all its values in every file loaded so
far. When a batch requires a wider type, earlier batches with values in that column are rewritten in
the same commit. This happens at most twice per column; adding a column requires no rewrite.

Casting loses the original formatting: ``007`` becomes 7. The table therefore also stores the raw
text of any value that does not round-trip, and wider types are always parsed from the original
text. As a result, the table does not depend on the order in which batches arrive.

The store contains four tables, in which ``delivery`` is the batch ID:

* ``records``: the typed rows, with one partition per batch.
* ``column_history``: each column's type after each batch, and whether it was added or widened.
* ``rejected_records``: repeated headers, and records with an unclosed quote or a wrong field count.
* ``delivered_files``: each file's batch. A file is loaded once and must not change afterwards.
"""

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    collect_set,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from wickline.functions.field_types import (
    DOUBLE,
    FIELD_TYPES,
    STRING,
    common_type,
    parse_field,
    infer_type_index,
)
from wickline.jobs.layout import resolve_immutable_setting
from wickline.jobs.transaction import transaction
from wickline.plans.scratch import materialize
from wickline.schemas import (
    BAR_SCHEMA,
    SIZE_COLUMNS,
    VENDOR_COLUMN_NAMES,
    require_columns,
)
from wickline.sources.headed_csv import (
    ORIGIN,
    CsvRecords,
    list_files,
    named,
    read_records,
)
from wickline.sources.store import Store

RECORDS = "records"
COLUMN_HISTORY = "column_history"
REJECTED_RECORDS = "rejected_records"
INGESTED_FILES = "delivered_files"

# Metadata columns: a record's source file, and the raw text of values that do not round-trip.
_FILE_COLUMN = "_file"
_RAW_VALUES_COLUMN = "_as_written"

_MINUTE = dt.timedelta(minutes=1)
_HISTORY_SCHEMA = (
    "delivery int, column_name string, column_type string, change string, n_values long"
)


class ColumnTypeError(ValueError):
    """Raised when a loaded column contains values that do not fit the requested type."""


class _ColumnInfo(NamedTuple):
    """A column's lowest position in any header, and its type (None until it has a value)."""

    place: int
    kind: str | None

    @property
    def stored_as(self) -> str:
        return self.kind or FIELD_TYPES[0]


def load_with_inferred_schema(
    spark: SparkSession, input_dir: str, output_dir: str, utc_offset: dt.timedelta
) -> None:
    """Ingest the new files under ``input_dir`` into the store at ``output_dir`` as one batch.

    Header matching is case-insensitive. Timestamps with an offset are converted to local time at
    the exchange's ``utc_offset``, which is fixed by the store's first load.
    """
    files_df, ingested_df = list_files(spark, input_dir), Store(spark, output_dir).get(
        INGESTED_FILES
    )
    if ingested_df is not None:
        files_df = files_df.join(ingested_df, "file", "anti")
    new_files = sorted(row.file for row in files_df.collect())
    if not new_files:
        return
    with transaction(spark, output_dir) as store:
        resolve_immutable_setting(store, "utc_offset_minutes", utc_offset // _MINUTE, 0)
        batch_id = store.notes["deliveries"] = store.notes.get("deliveries", 0) + 1
        if records := read_records(
            spark, new_files, reserved=[_FILE_COLUMN, _RAW_VALUES_COLUMN]
        ):
            _ingest_batch(store, batch_id, records)
        file_rows = [(file, batch_id) for file in new_files]
        store.append(
            INGESTED_FILES,
            _create_single_partition_df(spark, file_rows, "file string, delivery int"),
        )
        store.compact()


def read_loaded_records(
    spark: SparkSession, store_dir: str, types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the typed table, with its columns in header order.

    ``types`` can override columns with wider types than the inferred ones. These are parsed from
    the original text, so a numeric column requested as a string keeps its leading zeros.
    """
    store = Store(spark, store_dir)
    columns, types = _read_column_info(store), types or {}
    for name in columns.keys() & types.keys():
        if common_type(columns[name].kind, types[name]) != types[name]:
            raise ColumnTypeError(
                f"the column {name} is {columns[name].kind}, not {types[name]}"
            )

    def cast_column(name: str, stored_type: str) -> Column:
        if types.get(name, stored_type) == stored_type:
            return named(name)
        return parse_field(
            _get_raw_value(name, stored_type), types[name], _get_utc_offset(store)
        ).alias(name)

    return store.read(RECORDS).select(
        [cast_column(name, c.stored_as) for name, c in columns.items()]
    )


def read_loaded_bars(spark: SparkSession, store_dir: str) -> DataFrame:
    """Read the table as raw bars for downstream jobs, followed by any extra columns.

    Vendor column names are treated as aliases of the bar schema's names. A size may be formatted
    like ``100.0``, and becomes null if it has a fractional part.
    """
    columns = _read_column_info(Store(spark, store_dir))
    types, bar_columns = {}, []
    for field in BAR_SCHEMA:
        source_names = sorted(
            columns.keys() & {field.name, VENDOR_COLUMN_NAMES.get(field.name)}
        )
        for source_name in source_names:
            is_double_size = (
                field.name in SIZE_COLUMNS and columns[source_name].kind == DOUBLE
            )
            types[source_name] = (
                DOUBLE if is_double_size else field.dataType.simpleString()
            )
        if source_names:
            value = coalesce(*map(named, source_names))
            cast_value = value.try_cast(field.dataType)
            bar_columns.append(when(cast_value == value, cast_value).alias(field.name))
    extra_columns = (named(name) for name in columns if name not in types)
    bars_df = read_loaded_records(spark, store_dir, types).select(
        *bar_columns, *extra_columns
    )
    require_columns(bars_df, BAR_SCHEMA.names, "the loaded files")
    return bars_df


def _ingest_batch(store: Store, batch_id: int, records: CsvRecords) -> None:
    records_df = materialize(records.rows)
    is_valid = col(ORIGIN)["defect"].isNull()
    store.append(
        REJECTED_RECORDS,
        records_df.filter(~is_valid).select(f"{ORIGIN}.*").hint("rebalance"),
    )
    valid_df = records_df.filter(is_valid).withColumn(_FILE_COLUMN, col(ORIGIN)["file"])
    inferred_types, value_counts = _infer_column_types(valid_df, list(records.places))

    old_columns = _read_column_info(store)
    new_columns = dict(old_columns)
    for name, position in records.places.items():
        existing = old_columns.get(name, _ColumnInfo(position, None))
        new_columns[name] = _ColumnInfo(
            min(existing.place, position),
            common_type(existing.kind, inferred_types[name]),
        )
    store.notes["columns"] = new_columns

    widened = [
        name
        for name, column in old_columns.items()
        if column.kind not in (None, new_columns[name].kind)
    ]
    if widened:
        _widen_stored_columns(store, widened, old_columns)
    batch_types = {
        name: new_columns[name].kind for name in inferred_types if inferred_types[name]
    }
    store.put(
        RECORDS,
        _batch_label(batch_id),
        _cast_columns(valid_df, batch_types, _get_utc_offset(store)),
    )

    # A partition stores only the columns it has values for. Readers see nulls for the others.
    template_df = valid_df.select(
        _FILE_COLUMN, *(lit(None).cast(STRING).alias(name) for name in new_columns)
    )
    table_types = {
        name: column.stored_as for name, column in _read_column_info(store).items()
    }
    store.declare(
        RECORDS, _cast_columns(template_df, table_types, _get_utc_offset(store)).schema
    )

    def get_change_type(name: str) -> str:
        return (
            "widened" if name in widened else "kept" if name in old_columns else "added"
        )

    history = [
        (
            batch_id,
            name,
            table_types[name],
            get_change_type(name),
            value_counts.get(name, 0),
        )
        for name in table_types
    ]
    store.append(
        COLUMN_HISTORY,
        _create_single_partition_df(store.spark, history, _HISTORY_SCHEMA),
    )


def _infer_column_types(raw_df: DataFrame, names: Sequence[str]) -> tuple[dict, dict]:
    """Return each column's inferred type (or None) and non-null count, in a single pass."""
    aggregations = (
        struct(collect_set(infer_type_index(named(n))), F.count(named(n)))
        for n in names
    )
    types, value_counts = {}, {}
    for name, (type_indices, count) in zip(names, raw_df.agg(*aggregations).first()):
        types[name] = reduce(
            common_type, (FIELD_TYPES[index] for index in type_indices), None
        )
        value_counts[name] = count
    return types, value_counts


def _widen_stored_columns(
    store: Store, widened: Sequence[str], old_columns: Mapping[str, _ColumnInfo]
) -> None:
    """Rewrite the batches that have values in a ``widened`` column, using the new types."""
    new_columns = _read_column_info(store)
    affected_df = (
        store.read(COLUMN_HISTORY)
        .filter("n_values > 0")
        .groupBy("delivery")
        .agg(collect_list("column_name").alias("names"))
        .filter(arrays_overlap("names", lit(list(widened))))
    )
    # Open all partitions first, since writing one sets the table schema to that partition's schema.
    partitions = [
        (_batch_label(n), store.read(RECORDS, [_batch_label(n)]), names)
        for n, names in affected_df.collect()
    ]
    for label, stored_df, names in partitions:
        raw_columns = (
            _get_raw_value(name, old_columns[name].kind).alias(name) for name in names
        )
        types = {name: new_columns[name].kind for name in names}
        store.put(
            RECORDS,
            label,
            _cast_columns(
                stored_df.select(_FILE_COLUMN, *raw_columns),
                types,
                _get_utc_offset(store),
            ),
        )


def _cast_columns(
    raw_df: DataFrame, types: Mapping[str, str], utc_offset: dt.timedelta
) -> DataFrame:
    """Cast string columns to ``types``, keeping the raw text of values that do not round-trip."""
    typed_columns = {
        name: parse_field(named(name), dtype, utc_offset)
        for name, dtype in types.items()
    }
    raw_values = [
        when(named(name) != value.cast(STRING), named(name)).alias(name)
        for name, value in typed_columns.items()
        if types[name] != STRING
    ]
    raw_struct = [struct(*raw_values).alias(_RAW_VALUES_COLUMN)] if raw_values else []
    return raw_df.select(
        *(value.alias(name) for name, value in typed_columns.items()),
        _FILE_COLUMN,
        *raw_struct,
    )


def _get_raw_value(name: str, stored_type: str) -> Column:
    if stored_type == STRING:
        return named(name)
    return coalesce(col(_RAW_VALUES_COLUMN)[name], named(name).cast(STRING))


def _read_column_info(store: Store) -> dict[str, _ColumnInfo]:
    columns = {
        name: _ColumnInfo(*column)
        for name, column in store.notes.get("columns", {}).items()
    }
    return dict(sorted(columns.items(), key=lambda entry: (entry[1].place, entry[0])))


def _get_utc_offset(store: Store) -> dt.timedelta:
    return store.notes["utc_offset_minutes"] * _MINUTE


def _batch_label(batch_id: int) -> str:
    return f"delivery-{batch_id:06d}"


def _create_single_partition_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    # Arrow passes the rows directly to the JVM, whereas a list would go through Python workers.
    struct_type = StructType.fromDDL(schema)
    arrow_table = pa.table(list(map(list, zip(*rows))), struct_type.names)
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)

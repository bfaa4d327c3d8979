"""Exact substring deduplication across documents, using suffix arrays.

The corpus is partitioned so that identical byte windows land in the same shard (``anchors``). Each
shard's suffixes are sorted by external induced sorting (``suffix_sort``). Suffixes that start with
the same window are then adjacent and can be identified by their longest common prefix (LCP) values.
All occurrences outside the earliest document are duplicates.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_agg,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    flatten,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from wickline.llm.anchors import (
    MAX_TASKS,
    MIN_WINDOW,
    cut_by_anchor,
    cut_by_window,
    split_into_routed_segments,
)
from wickline.llm.columns import attach, replace_spans, row_key, text_bytes
from wickline.llm.shard_search import find_repeated_spans
from wickline.llm.spill import SpillConfig
from wickline.llm.stages import settle, materialize_steps
from wickline.llm.suffix_tuples import MAX_LCP
from wickline.plans.joins import join_lookup
from wickline.plans.scratch import create_scratch_folder

# Longer documents are split across tasks, in sections that overlap so that no window is lost.
_SECTION_BYTES = 1 << 20
# At this size, sorting a route (partition key) is faster than running another pass to split it.
_SMALL_ROUTE_BYTES = 1 << 17
_SPANS = "owner binary, start long, end long"
_SPAN_LIST = "array<struct<start: long, end: long>>"


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 50,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_bytes: int = 4 << 20,
    max_route_bytes: int | None = None,
    space: SpillConfig | None = None,
) -> DataFrame:
    """Add ``removed_spans``, ``n_removed`` and ``kept_bytes`` (the text without those spans).

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_bytes`` bytes that also
    occurs in a document with a smaller id. The spans are the maximal ``(start, end)`` runs of such
    bytes. A span may split a multi-byte character, so ``kept_bytes`` is binary.

    Null and empty texts get no spans and empty ``kept_bytes``. Repeats within a document or among
    rows with the same id are kept, so duplicate rows get the same result. Rows with a null id are
    excluded from matching. Texts are never truncated, and empty input gives empty output.

    ``shard_bytes`` is the target shard size, regardless of corpus size. A route (partition key)
    whose chunks exceed ``max_route_bytes`` is treated as skewed and split across many shards. That
    limit defaults to the smaller of ``shard_bytes`` and the data size per shuffle partition.
    ``space`` sets each task's memory budget; by default the rest spills to the shared scratch
    directory, which can be on any file system.
    """
    if not MIN_WINDOW <= min_bytes <= MAX_LCP:
        raise ValueError(f"min_bytes must be from {MIN_WINDOW} to {MAX_LCP}")
    data = text_bytes(text_col)
    join_key = row_key(id_col, text_col)

    def find_spans() -> DataFrame:
        spill_config = space or SpillConfig(
            create_scratch_folder(docs.sparkSession).url()
        )
        search_fn = partial(_search_shards, min_bytes, shard_bytes, spill_config)
        texts = docs.select(
            join_key.alias("owner"),
            col(id_col).cast("long").alias("doc_id"),
            data.alias("data"),
        )
        chunks = settle(
            _split_into_chunks(texts.filter("doc_id IS NOT NULL"), min_bytes)
        )
        distinct_chunks = _deduplicate_chunks(chunks)
        skew_threshold = max_route_bytes or min(
            shard_bytes, _target_partition_bytes(distinct_chunks)
        )
        return _merged(
            _search_with_skew_handling(
                chunks, distinct_chunks, min_bytes, skew_threshold, search_fn
            )
        )

    removed_spans = col("removed_spans")
    return (
        attach(docs, join_key, materialize_steps(find_spans), "removed_spans")
        .withColumn("removed_spans", coalesce(removed_spans, array()))
        .withColumn("kept_bytes", replace_spans(data, removed_spans))
        .withColumn("n_removed", (length(data) - length("kept_bytes")).cast("long"))
    )


def _split_into_chunks(texts: DataFrame, window: int) -> DataFrame:
    stats_by_id = texts.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.sum(length("data")).alias("size")
    )
    max_rows_per_id, total_bytes = stats_by_id.agg(F.max("n"), F.sum("size")).first()
    if (max_rows_per_id or 0) > 1:
        texts = texts.distinct()
    starts = sequence(lit(0), length("data"), lit(_SECTION_BYTES))
    sections = transform(
        starts,
        lambda start: struct(
            start.cast("long").alias("start"),
            substring("data", start + 1, _SECTION_BYTES + window - 1).alias("data"),
        ),
    )
    sections = texts.select("owner", "doc_id", inline(sections))
    return split_into_routed_segments(sections, window, total_bytes or 0)


def _deduplicate_chunks(pieces: DataFrame) -> DataFrame:
    """Return one row per distinct chunk, with its digest as ``owner`` and its lowest ``doc_id``."""
    grouped = pieces.groupBy(_chunk_digest().alias("owner"), "route", "data")
    return settle(grouped.agg(F.min("doc_id").alias("doc_id")))


def _search_with_skew_handling(
    pieces: DataFrame,
    distinct_chunks: DataFrame,
    window: int,
    max_bytes: int,
    search_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Find repeated ``(owner, start, end)`` spans, splitting routes larger than ``max_bytes``.

    A passage that appears in many different contexts would overload one shard. Its chunks are split
    again by anchor, then by window for anchors that are still skewed. Each split exposes more
    duplicates to drop, and all remaining chunks are searched in one pass.
    """
    top_level_chunks = distinct_chunks
    levels = []
    unskewed_dfs = []
    for split_fn in (cut_by_anchor, cut_by_window):
        route_sizes = distinct_chunks.groupBy("route").agg(
            F.sum(length("data")).alias("load")
        )
        skewed_routes = settle(route_sizes.filter(col("load") > max_bytes))
        if skewed_routes.isEmpty():
            break
        unskewed_dfs.append(
            join_lookup(distinct_chunks, skewed_routes, ["route"], "anti")
        )
        parent_chunks = join_lookup(distinct_chunks, skewed_routes, ["route"], "semi")
        subchunks = settle(split_fn(parent_chunks, window))
        distinct_chunks = _deduplicate_chunks(subchunks)
        levels.append((parent_chunks, subchunks, distinct_chunks))

    matched_spans = settle(
        search_fn(reduce(DataFrame.unionByName, unskewed_dfs, distinct_chunks))
    )
    spans = matched_spans.limit(0)
    for level in reversed(levels):
        spans = _merge_subchunk_spans(*level, matched_spans.unionByName(spans), window)
    return _propagate_spans_to_duplicates(
        pieces, top_level_chunks, matched_spans.unionByName(spans)
    )


def _merge_subchunk_spans(
    parent_chunks: DataFrame,
    subchunks: DataFrame,
    distinct_subchunks: DataFrame,
    spans: DataFrame,
    window: int,
) -> DataFrame:
    """Compute each parent chunk's maximal spans from the ``spans`` of its distinct subchunks.

    Each window lies in exactly one subchunk, and a subchunk seen in an earlier document is a full
    duplicate. So only first occurrences are joined back, and all windows in the gaps between them
    are duplicates.
    """
    spans_by_digest = _collect_spans_by_digest(
        distinct_subchunks, spans
    ).withColumnRenamed("first_id", "doc_id")
    start = col("start")
    first_occurrences = join_lookup(
        _to_chunk_metadata(subchunks), spans_by_digest, ["digest", "doc_id"]
    ).select(
        "owner",
        _span(start, start + col("size") - window + 1).alias("windows"),
        transform(
            "own", lambda span: _span(start + span.start, start + span.end)
        ).alias("own"),
    )
    n_windows = length("data").cast("long") - window + 1
    end_sentinels = parent_chunks.select(
        "owner", _span(n_windows, n_windows).alias("windows")
    )
    gaps = zip_with(
        concat(array(lit(0)), "windows.end"),
        "windows.start",
        lambda prev_end, next_start: _span(prev_end, next_start + window - 1),
    )
    repeated_spans = concat(
        "own", F.filter(gaps, lambda gap: gap.end - gap.start >= window)
    )
    return (
        first_occurrences.unionByName(end_sentinels, allowMissingColumns=True)
        .groupBy("owner")
        .agg(
            sort_array(array_agg("windows")).alias("windows"),
            flatten(array_agg("own")).alias("own"),
        )
        .select("owner", inline(_merge_span_array(repeated_spans)))
    )


def _propagate_spans_to_duplicates(
    pieces: DataFrame, distinct_chunks: DataFrame, spans: DataFrame
) -> DataFrame:
    """Map each distinct chunk's spans to its first document; mark later copies as full repeats."""
    full_span = array(struct(lit(0).alias("start"), col("size").alias("end")))
    repeated_spans = when(col("doc_id") > col("first_id"), full_span).otherwise(
        col("own")
    )
    return (
        join_lookup(
            _to_chunk_metadata(pieces),
            _collect_spans_by_digest(distinct_chunks, spans),
            ["digest"],
        )
        .withColumn("span", explode(repeated_spans))
        .selectExpr("owner", "start + span.start AS start", "start + span.end AS end")
    )


def _collect_spans_by_digest(distinct_chunks: DataFrame, spans: DataFrame) -> DataFrame:
    spans_by_owner = spans.groupBy("owner").agg(
        array_agg(struct("start", "end")).alias("own")
    )
    return distinct_chunks.join(spans_by_owner, "owner", "left").select(
        col("owner").alias("digest"), col("doc_id").alias("first_id"), "own"
    )


def _to_chunk_metadata(pieces: DataFrame) -> DataFrame:
    return pieces.withColumns({"digest": _chunk_digest(), "size": length("data")}).drop(
        "data"
    )


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _merge_span_array(spans: Column) -> Column:
    """Merge one chunk's array of spans, like ``_merged``. The chunk size bounds the array size."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = try_element_at(acc, lit(-1))
        merged_span = _span(last.start, greatest(last.end, span.end))
        extended = concat(F.slice(acc, 1, size(acc) - 1), array(merged_span))
        return when(span.start <= last.end, extended).otherwise(
            concat(acc, array(span))
        )

    return aggregate(sort_array(spans), array().cast(_SPAN_LIST), merge_span)


def _chunk_digest() -> Column:
    return unhex(sha2("data", 256))


def _total_bytes(pieces: DataFrame) -> int:
    return pieces.agg(F.sum(length("data"))).first()[0] or 0


def _target_partition_bytes(pieces: DataFrame) -> int:
    n_partitions = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(_total_bytes(pieces) // n_partitions, _SMALL_ROUTE_BYTES)


def _search_shards(
    window: int, shard_bytes: int, space: SpillConfig, pieces: DataFrame
) -> DataFrame:
    """Partition chunks into shards by route and search each shard for repeated spans.

    With more than ``MAX_TASKS`` shards, each task processes several shards sequentially.
    """
    parallelism = pieces.sparkSession.sparkContext.defaultParallelism
    n_shards = max(_total_bytes(pieces) // shard_bytes, parallelism)
    shards_per_task = -(-n_shards // MAX_TASKS)
    shard_index = (
        pmod(xxhash64("route"), lit(shards_per_task)) if shards_per_task > 1 else lit(0)
    )
    partitioned_df = pieces.repartition(min(n_shards, MAX_TASKS), "route")
    shards = (
        partitioned_df.withColumn("turn", shard_index)
        .drop("route")
        .sortWithinPartitions("turn")
    )
    return shards.mapInArrow(
        partial(_search_shards_sequentially, window, space), _SPANS
    )


def _search_shards_sequentially(
    window: int, space: SpillConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    batch_slices = (
        batch.slice(offset, count)
        for batch in batches
        for _, offset, count in zip(
            *np.unique(batch["turn"], return_index=True, return_counts=True)
        )
    )
    for _, shard in groupby(batch_slices, lambda batch_slice: batch_slice["turn"][0]):
        yield from find_repeated_spans(shard, window, space)


def _merged(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and return them as a sorted array per ``owner``."""
    owner_window = Window.partitionBy("owner").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        owner_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(owner_window))
        .groupBy("owner", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("owner")
        .agg(sort_array(array_agg("span")).alias("spans"))
    )

"""Route text to shards so that identical byte windows are always co-located.

A window's *anchor* is its minimizer: the minimum hash of the shorter substrings inside it.
Identical windows have the same anchor, so a window whose anchor occurs in no other document has no
duplicate and need not be shuffled. Every other window is routed to its anchor's *home*, one of the
documents containing that anchor. Adjacent windows usually share a home and are shuffled together as
one *segment* (or piece).

Hashes are only used for routing. A collision shuffles extra text but does not affect the result.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from wickline.llm.batches import (
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    sizes_to_offsets,
    slice_rows_by_bytes,
    run_start_mask,
)

MIN_WINDOW = 8
# Spark performs poorly with more tasks per stage than this.
MAX_TASKS = 1 << 17

_BLOCK_BYTES = 4 << 20
_BLOCKS_PER_TASK = 2
_HASH_BATCH_BYTES = 1 << 16
_DEDUP_BATCH_BYTES = 1 << 18
# Segments are also split before one in every N anchors (content-defined chunking), so the interior
# of a passage yields the same segments wherever it is quoted, and after a maximum window count.
_ANCHORS_PER_CUT = 32
_WINDOWS_PER_SEGMENT = 1024
# The lowest bit of ``home`` flags an anchor that was seen more than once.
_OCCURRENCE_DTYPE = np.dtype([("anchor", np.uint64), ("home", np.uint32)])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor; ``start`` is an offset within ``row``."""

    row: np.ndarray
    start: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def split_into_routed_segments(
    sections_df: DataFrame, window: int, total_bytes: int
) -> DataFrame:
    """Split sections ``(owner, doc_id, start, data)`` into segments with an added ``route`` column.

    Any window that occurs in two sections is contained in a segment, and identical windows get the
    same route. Anchors are deduplicated per block of text, so a frequent one is emitted only once
    per block.
    """
    n_blocks = total_bytes // _BLOCK_BYTES + 1
    n_cores = sections_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = min(max(n_blocks // _BLOCKS_PER_TASK, n_cores), MAX_TASKS)
    section_hash = xxhash64("owner", "start")
    blocks_df = sections_df.withColumns(
        {"home": section_hash, "block": pmod(section_hash, lit(n_blocks))}
    )
    blocks_df = blocks_df.repartition(n_tasks, "block")
    shared_anchors_df = (
        blocks_df.groupBy("block")
        .applyInArrow(
            lambda block: _bucket_anchors(block, window, n_blocks // 2 + 1),
            "bucket long, block long, sightings binary",
        )
        .repartition(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_find_shared_anchors, "block long, sightings binary")
        .repartition(n_tasks, "block")
    )
    schema = sections_df.withColumn("route", lit(0).cast("long")).schema
    return (
        blocks_df.groupBy("block")
        .cogroup(shared_anchors_df.groupBy("block"))
        .applyInArrow(partial(_split_block_into_segments, window), schema)
    )


def cut_by_anchor(pieces: DataFrame, window: int) -> DataFrame:
    """Split segments ``(owner, doc_id, data)`` into runs of windows, each routed by its anchor.

    The output is about five times the input size. The new ``start`` is relative to the original
    segment.
    """
    schema = "owner binary, doc_id long, start long, data binary, route long"
    return pieces.select("owner", "doc_id", "data").mapInArrow(
        partial(_split_by_anchor_runs, window), schema
    )


def cut_by_window(pieces: DataFrame, window: int) -> DataFrame:
    """Like ``cut_by_anchor``, but split into single windows, each routed by its content hash.

    Segments on a skewed route share most of their windows, so each task drops any window that it
    also finds in an earlier document. Such a window is a duplicate and cannot be a first occurrence.
    """
    schema = "owner binary, doc_id long, start long, data binary"
    return (
        pieces.sortWithinPartitions("route")
        .mapInArrow(partial(_deduplicate_windows, window), schema)
        .withColumn("route", xxhash64("data"))
    )


def find_anchor_runs(texts: pa.Array, window: int) -> AnchorRuns:
    """Return the anchor runs of all windows fully contained in one of the binary ``texts``."""
    return AnchorRuns(*map(np.concatenate, zip(*_iter_run_batches(texts, window))))


def _iter_run_batches(texts: pa.Array, window: int) -> Iterator[AnchorRuns]:
    for row_slice in slice_rows_by_bytes(texts, _HASH_BATCH_BYTES):
        data, offsets = flatten_bytes(texts[row_slice])
        anchors = _compute_minimizers(
            np.append(data, np.zeros(window, np.uint8)), window
        )
        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        is_run_start = run_start_mask(anchors)
        is_run_start[offsets] = is_run_start[window_ends] = True
        bounds = np.flatnonzero(is_run_start)
        rows = np.repeat(
            np.arange(len(window_ends)), np.diff(np.searchsorted(bounds, offsets))
        )
        in_bounds = bounds[:-1] < window_ends[rows]
        rows = rows[in_bounds]
        starts = bounds[:-1][in_bounds]
        anchors = anchors[starts] * _HASH_MULTIPLIER
        yield AnchorRuns(
            rows + row_slice.start,
            starts - offsets[rows],
            np.diff(bounds)[in_bounds],
            anchors,
        )


def _compute_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half the window length."""
    n_words = max(window // 16, 1)
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1) * _HASH_MULTIPLIER
    words ^= words >> np.uint64(32)
    n_hashes = len(data) - 8 * n_words + 1
    hashes = np.zeros(n_hashes, np.uint64)
    for offset in range(0, 8 * n_words, 8):
        hashes += words[offset : offset + n_hashes]
        hashes *= _HASH_MULTIPLIER
    span, target_span = 1, window - 8 * n_words + 1
    while span < target_span:
        step = min(span, target_span - span)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        span = span + step
    return hashes


def _bucket_anchors(block: pa.Table, window: int, n_buckets: int) -> pa.Table:
    """Range-partition a block's distinct anchors into buckets, each with its minimum home."""
    runs = find_anchor_runs(block["data"].combine_chunks(), window)
    order = np.argsort(runs.anchor)
    anchors = runs.anchor[order]
    rows = runs.row[order]
    group_starts = np.flatnonzero(run_start_mask(anchors))
    homes = (block["home"].to_numpy() >> 33).astype(np.uint32) << 1
    is_shared = np.minimum.reduceat(rows, group_starts) != np.maximum.reduceat(
        rows, group_starts
    )
    occurrences = np.empty(len(group_starts), _OCCURRENCE_DTYPE)
    occurrences["anchor"] = anchors[group_starts]
    occurrences["home"] = np.minimum.reduceat(homes[rows], group_starts) | is_shared
    buckets, packed = _pack_by_key(
        (anchors[group_starts] >> 32) * n_buckets >> 32, occurrences
    )
    block_ids = pa.repeat(block["block"][0], len(buckets))
    return pa.table({"bucket": buckets, "block": block_ids, "sightings": packed})


def _find_shared_anchors(bucket: pa.Table) -> pa.Table:
    """Return, for each block, the anchors that occur in multiple sections and their homes."""
    data, offsets = flatten_bytes(bucket["sightings"].combine_chunks())
    occurrences = data.view(_OCCURRENCE_DTYPE).copy()
    block_ids = np.repeat(
        bucket["block"].to_numpy(), np.diff(offsets) // _OCCURRENCE_DTYPE.itemsize
    )
    order = np.argsort(occurrences["anchor"])
    group_starts = np.flatnonzero(run_start_mask(occurrences["anchor"][order]))
    n_blocks = np.diff(group_starts, append=len(order))
    homes = np.minimum.reduceat(occurrences["home"][order], group_starts) | (
        n_blocks > 1
    )
    occurrences["home"][order] = np.repeat(homes, n_blocks)
    is_shared = occurrences["home"] & 1 == 1
    return pa.table(
        _pack_by_key(block_ids[is_shared], occurrences[is_shared]),
        ["block", "sightings"],
    )


def _split_block_into_segments(
    window: int, block: pa.Table, replies: pa.Table
) -> pa.Table:
    texts = block["data"].combine_chunks()
    runs, routes = _select_shared_runs(find_anchor_runs(texts, window), replies)
    follows_gap = runs.start != np.roll(runs.start + runs.n_windows, 1)
    is_cut_point = (runs.anchor >> 32) % _ANCHORS_PER_CUT == 0
    first_runs = np.flatnonzero(
        run_start_mask(runs.row) | run_start_mask(routes) | follows_gap | is_cut_point
    )
    n_windows = np.add.reduceat(runs.n_windows, first_runs)

    n_segments = -(-n_windows // _WINDOWS_PER_SEGMENT)
    segment_offsets = (
        expand_ranges(np.zeros_like(n_segments), n_segments) * _WINDOWS_PER_SEGMENT
    )
    sizes = (
        np.minimum(
            np.repeat(n_windows, n_segments) - segment_offsets, _WINDOWS_PER_SEGMENT
        )
        + window
        - 1
    )
    first_runs = np.repeat(first_runs, n_segments)
    rows = runs.row[first_runs]
    starts = runs.start[first_runs] + segment_offsets
    return pa.table(
        {
            "owner": block["owner"].take(rows),
            "doc_id": block["doc_id"].take(rows),
            "start": block["start"].to_numpy()[rows] + starts,
            "data": _extract_substrings(texts, rows, starts, sizes),
            "route": routes[first_runs].astype(np.int64),
        }
    )


def _split_by_anchor_runs(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in (
        batch[rows] for batch in batches for rows in slice_rows_by_bytes(batch["data"])
    ):
        rows, starts, n_windows, anchors = find_anchor_runs(segments["data"], window)
        yield pa.record_batch(
            {
                "owner": segments["owner"].take(rows),
                "doc_id": segments["doc_id"].take(rows),
                "start": starts,
                "data": _extract_substrings(
                    segments["data"], rows, starts, n_windows + window - 1
                ),
                "route": anchors.view(np.int64),
            }
        )


def _deduplicate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for segments in (
        b[rows]
        for b in batches
        for rows in slice_rows_by_bytes(b["data"], _DEDUP_BATCH_BYTES)
    ):
        data, offsets = flatten_bytes(segments["data"])
        n_windows = np.diff(offsets).astype(np.int64) - window + 1
        rows = np.repeat(np.arange(len(segments)), n_windows)
        starts = expand_ranges(np.zeros_like(n_windows), n_windows)
        window_bytes = sliding_window_view(data, window)[offsets[rows] + starts]
        windows = to_binary_array(
            window_bytes.ravel(), np.arange(len(rows) + 1) * window
        )

        window_ids = windows.dictionary_encode().indices.to_numpy()
        doc_ids = segments["doc_id"].to_numpy()[rows]
        min_doc_ids = np.full(len(rows), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, window_ids, doc_ids)
        keep_indices = np.flatnonzero(doc_ids == min_doc_ids[window_ids])
        yield pa.record_batch(
            {
                "owner": segments["owner"].take(rows[keep_indices]),
                "doc_id": doc_ids[keep_indices],
                "start": starts[keep_indices],
                "data": windows.take(keep_indices),
            }
        )


def _extract_substrings(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    return to_binary_array(
        data[expand_ranges(offsets[rows] + starts, sizes)], sizes_to_offsets(sizes)
    )


def _select_shared_runs(
    runs: AnchorRuns, replies: pa.Table
) -> tuple[AnchorRuns, np.ndarray]:
    """Return the runs that match the shared anchors in ``replies``, along with their homes."""
    shared = flatten_bytes(replies["sightings"].combine_chunks())[0].view(
        _OCCURRENCE_DTYPE
    )
    order = np.argsort(shared["anchor"])
    anchors = shared["anchor"][order]
    positions = np.searchsorted(anchors, runs.anchor)
    matched = np.flatnonzero(positions < len(anchors))
    matched = matched[anchors[positions[matched]] == runs.anchor[matched]]
    return (
        AnchorRuns(*(values[matched] for values in runs)),
        shared["home"][order[positions[matched]]],
    )


def _pack_by_key(keys: np.ndarray, occurrences: np.ndarray) -> list[pa.Array]:
    """Return one key and one packed binary value for each run of equal keys."""
    group_starts = np.flatnonzero(run_start_mask(keys))
    return [
        pa.array(keys[group_starts], pa.int64()),
        to_binary_array(occurrences, np.append(group_starts, len(keys))),
    ]

"""Nearest-neighbour search over intraday price paths, using an inverted-file (IVF) index.

Randomly sampled sessions serve as pivots, and every session is assigned to the cell of its nearest
pivot. Each query searches its own cell first to establish a search radius. It then probes only the
other cells whose boundary is close enough, given that radius, to contain a better match.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    isnotnull,
    lit,
    pandas_udf,
    rint,
    row_number,
    second,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    xxhash64,
)

from wickline.functions.clock import minute_of_day, trade_date
from wickline.functions.matrices import cells_within, nearest_rows, unit_rows
from wickline.plans.joins import repartition_across_cores
from wickline.plans.scratch import materialize

# The 15-minute marks of a complete session, 09:15 to 15:15, as minutes of the day.
SESSION_MINUTES = tuple(range(9 * 60 + 15, 15 * 60 + 16, 15))

# Cap the pivot count to limit the broadcast to 50 MB. Fewer pivots only result in larger cells.
MAX_PIVOTS = 1 << 18

_SESSION_KEY = ["series", "trade_date"]
_TILE_KEY = ("cell", "shard", "chunk")
_MATCH_SCHEMA = "series string, trade_date date, match_series string, match_date date, distance double"


def get_complete_sessions(bars: DataFrame) -> DataFrame:
    """Collect ``closes`` at ``SESSION_MINUTES`` per series and day, dropping flat or partial days."""
    on_grid = minute_of_day().isin(*SESSION_MINUTES) & (second("ts") == 0)
    return (
        bars.where(on_grid & isnotnull("close"))
        .groupBy("series", trade_date().alias("trade_date"))
        .agg(sort_array(collect_list(struct("ts", "close")))["close"].alias("closes"))
        .where(size("closes") == len(SESSION_MINUTES))
        .where(array_min("closes") < array_max("closes"))
    )


def find_similar_sessions(
    sessions: DataFrame,
    top_k: int = 5,
    radius_factor: float = 0.4,
    tile_size: int = 4096,
) -> DataFrame:
    """Find the ``top_k`` nearest neighbours of each session from ``get_complete_sessions``.

    Closes are mean-centred and scaled to unit length, and distances are exact. A cell is probed if
    its boundary is closer than ``radius_factor`` times the session's search radius. A factor of 1
    guarantees full recall. A much smaller one is usually enough, because a neighbour rarely lies
    directly across a boundary.

    The pivot count is about the square root of the session count, so the broadcast copy held by
    each task takes 6 MB for a billion sessions.
    """
    hashed = materialize(sessions.withColumn("draw", xxhash64(*_SESSION_KEY)))
    pivot_rows = _sample_pivots(hashed).select("closes").toPandas()
    vectors = (
        _normalize_closes(pivot_rows["closes"]) if len(pivot_rows) else np.zeros((0, 1))
    )
    pivots = hashed.sparkSession.sparkContext.broadcast(
        np.unique(vectors.round(12), axis=0)
    )

    @pandas_udf("int")
    def assign_cell(closes: pd.Series) -> pd.Series:
        return pd.Series(nearest_rows(_normalize_closes(closes), pivots.value, 1)[:, 0])

    @pandas_udf("array<int>")
    def find_nearby_cells(
        closes: pd.Series, cell: pd.Series, radius: pd.Series
    ) -> pd.Series:
        limits = radius_factor * radius.to_numpy()
        return pd.Series(
            cells_within(
                _normalize_closes(closes), pivots.value, cell.to_numpy(), limits
            )
        )

    indexed = materialize(hashed.withColumn("cell", assign_cell("closes")))
    candidates = materialize(_limit_duplicate_shapes(indexed, keep=top_k + 1))
    same_cell_matches = materialize(
        _keep_top_matches(_search_tiles(indexed, candidates, top_k, tile_size), top_k)
    )
    radii = same_cell_matches.where(col("place") == top_k).select(
        *_SESSION_KEY, "distance"
    )
    other_cells = find_nearby_cells(
        "closes", "cell", coalesce("distance", lit(math.inf))
    )
    probes = materialize(
        indexed.join(radii, _SESSION_KEY, "left").withColumn("cell", other_cells)
    )
    other_cell_matches = _search_tiles(
        probes.withColumn("cell", explode("cell")), candidates, top_k, tile_size
    )
    return _keep_top_matches(
        same_cell_matches.drop("place").unionByName(other_cell_matches), top_k
    ).select(*_SESSION_KEY, "place", "match_series", "match_date", "distance")


def _sample_pivots(sessions: DataFrame) -> DataFrame:
    """Sample pivots by hash. Hashes are uniform, so a pre-filter leaves about 2x the sample to sort."""
    n_sessions = sessions.count()
    n_pivots = min(math.isqrt(n_sessions), MAX_PIVOTS)
    fraction = (2 * n_pivots + 64) / max(n_sessions, 1)
    return (
        sessions.where(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(n_pivots)
    )


def _normalize_closes(closes: pd.Series) -> np.ndarray:
    return unit_rows(np.stack(closes))


def _limit_duplicate_shapes(sessions: DataFrame, keep: int) -> DataFrame:
    """Keep at most ``keep`` sessions per normalized shape; further duplicates cannot improve a search."""
    min_close = array_min("closes")
    max_close = array_max("closes")
    step = (max_close - min_close) / 1e10
    quantized_shape = transform(
        "closes", lambda close: rint(try_divide(close - min_close, step))
    )
    shape_window = Window.partitionBy("outline").orderBy("draw")
    return (
        sessions.withColumn("outline", quantized_shape)
        .withColumn("copy", row_number().over(shape_window))
        .where(col("copy") <= keep)
        .select(*sessions.columns)
    )


def _search_tiles(
    probes: DataFrame, candidates: DataFrame, top_k: int, tile_size: int
) -> DataFrame:
    """Split each cell's candidates into shards and probes into chunks, then search every pair."""
    combined = probes.selectExpr("cell", "true AS is_probe").union(
        candidates.selectExpr("cell", "false")
    )
    tile_counts = materialize(
        combined.groupBy("cell").agg(
            ceil(count_if(~col("is_probe")) / tile_size).alias("shard"),
            ceil(count_if("is_probe") / tile_size).alias("chunk"),
        )
    ).where("shard > 0 AND chunk > 0")

    def assign_tiles(df: DataFrame, bucket_col: str, replicate_col: str) -> DataFrame:
        tiled = df.join(tile_counts, "cell").selectExpr(
            *_SESSION_KEY,
            "closes",
            "cell",
            f"pmod(draw, {bucket_col}) AS {bucket_col}",
            f"explode(sequence(0, {replicate_col} - 1)) AS {replicate_col}",
        )
        return repartition_across_cores(tiled, *_TILE_KEY)

    tiled_probes = assign_tiles(probes, "chunk", "shard")
    tiled_candidates = assign_tiles(candidates, "shard", "chunk")
    tiles = tiled_probes.groupBy(*_TILE_KEY).cogroup(
        tiled_candidates.groupBy(*_TILE_KEY)
    )
    return tiles.applyInPandas(
        lambda chunk, shard: _find_nearest_matches(chunk, shard, top_k), _MATCH_SCHEMA
    )


def _find_nearest_matches(
    queries: pd.DataFrame, candidates: pd.DataFrame, top_k: int
) -> pd.DataFrame:
    """Return at least the ``top_k`` nearest candidates for each query, excluding self-matches."""
    query_idx = match_idx = np.empty(0, dtype=int)
    distance = np.empty(0)
    if len(queries) and len(candidates):
        query_vecs = _normalize_closes(queries["closes"])
        candidate_vecs = _normalize_closes(candidates["closes"])
        nearest = nearest_rows(query_vecs, candidate_vecs, top_k + 1)
        query_idx = np.repeat(np.arange(len(query_vecs)), nearest.shape[1])
        match_idx = nearest.ravel()
        distance = np.linalg.norm(
            query_vecs[query_idx] - candidate_vecs[match_idx], axis=1
        )
    matches = pd.DataFrame(
        {
            "series": queries["series"].to_numpy()[query_idx],
            "trade_date": queries["trade_date"].to_numpy()[query_idx],
            "match_series": candidates["series"].to_numpy()[match_idx],
            "match_date": candidates["trade_date"].to_numpy()[match_idx],
            "distance": distance,
        }
    )
    return matches[
        (matches.series != matches.match_series)
        | (matches.trade_date != matches.match_date)
    ]


def _keep_top_matches(matches: DataFrame, top_k: int) -> DataFrame:
    session_window = Window.partitionBy(*_SESSION_KEY)
    rank = row_number().over(
        session_window.orderBy("distance", "match_series", "match_date")
    )
    return matches.withColumn("place", rank).where(col("place") <= top_k)

"""Two linear models pooled across all series: next-bar direction and bar volume.

Each has a function that builds examples from prepared bars, one that fits and saves the model, and
one that scores examples with the saved model. Features never look ahead. A saved model is never
overwritten, so each training run needs a new ``model_dir``.
"""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    log,
    tanh,
    try_divide,
)

from wickline.functions.clock import minute_of_day, timestamp_ntz_literal
from wickline.operators.averages import (
    DEFAULT_INTERVAL,
    trailing_window,
    partial_sma_frames,
)
from wickline.operators.candles import candle_frames
from wickline.operators.prepare import with_smoothed_close
from wickline.operators.rsi import price_change_frames, cutler_rsi_frames
from wickline.plans.timeline import SERIES_TIMELINE, WindowColumns, add_window_columns
from wickline.schemas import BAR_KEY

DIRECTION_FEATURES = (
    "close_lead",
    "body",
    "smoothed_body",
    "step",
    "stretch",
    "strength",
)

_VOLUME_LOOKBACKS = (1, 2, 5, 12)
_LEVEL_BARS = 25
_SLOT_MINUTES = 15


def build_direction_examples(bars: DataFrame) -> DataFrame:
    """Compute ``DIRECTION_FEATURES``, ``went_up`` and ``next_ts`` per bar.

    Only bars with a positive smoothed close are included. Price differences are normalized by the
    recent mean bar range and squashed to [-1, 1] with tanh, so that one model fits all price levels
    and bad prints carry no extra weight.
    """
    price = col("ha_close")
    target_columns = {
        "went_up": lead(price).over(SERIES_TIMELINE.window) > price,
        "next_ts": lead("ts").over(SERIES_TIMELINE.window),
    }
    scale_columns = {
        "unit": avg(F.abs(col("high") - col("low"))).over(
            trailing_window(DEFAULT_INTERVAL)
        )
    }
    with_indicators = add_window_columns(
        with_smoothed_close(bars).filter(price > 0),
        candle_frames(),
        price_change_frames(),
        partial_sma_frames(DEFAULT_INTERVAL),
        cutler_rsi_frames(),
        WindowColumns(scale_columns, before=DEFAULT_INTERVAL - 1),
        WindowColumns(target_columns, after=1),
    )

    def normalize(difference: Column) -> Column:
        return tanh(try_divide(difference, col("unit")))

    clamped_close = greatest("low", least("high", "close"))
    return with_indicators.select(
        *BAR_KEY,
        *target_columns,
        normalize(clamped_close - price).alias("close_lead"),
        normalize(clamped_close - col("open")).alias("body"),
        normalize(price - col("ha_open")).alias("smoothed_body"),
        normalize(col("change")).alias("step"),
        normalize((price - col("sma_partial")) / 3).alias("stretch"),
        (col("rsi") / 50 - 1).alias("strength"),
    ).fillna(0.0, list(DIRECTION_FEATURES))


def train_direction_model(
    examples: DataFrame, cutoff_date: dt.date, model_dir: str
) -> None:
    """Fit and save a logistic regression on examples with labels known before ``cutoff_date``."""
    train_df = examples.filter(col("next_ts") < timestamp_ntz_literal(cutoff_date))
    labelled = train_df.select(
        col("went_up").cast("double").alias("label"), *DIRECTION_FEATURES
    )
    stages = [
        VectorAssembler(inputCols=list(DIRECTION_FEATURES), outputCol="features"),
        LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(_with_neutral_examples(labelled, [0.0, 1.0])).save(
        model_dir
    )


def score_direction(examples: DataFrame, model_dir: str) -> DataFrame:
    """Predict ``p_up``, the probability of a higher next smoothed close, with the saved model."""
    scored = PipelineModel.load(model_dir).transform(examples)
    return scored.select(
        *BAR_KEY, "went_up", vector_to_array("probability")[1].alias("p_up")
    )


def build_volume_examples(bars: DataFrame) -> DataFrame:
    """Compute ``log_volume`` and its features for positive-volume bars, except each series' first.

    The features are the series' trailing mean log volume (``level``), the excess of shorter
    trailing means over that level, and the 15-minute time slots of this bar and the previous one.
    """

    def trailing_mean(n_bars: int) -> Column:
        return avg("log_volume").over(SERIES_TIMELINE.window.rowsBetween(-n_bars, -1))

    level = trailing_mean(_LEVEL_BARS)
    lag_features = {
        "prev_log_volume": lag("log_volume").over(SERIES_TIMELINE.window),
        "prev_slot": lag("slot").over(SERIES_TIMELINE.window),
        "level": level,
        **{
            f"excess_{lookback}": trailing_mean(lookback) - level
            for lookback in _VOLUME_LOOKBACKS
        },
    }
    traded_bars = bars.filter("volume > 0").select(
        *BAR_KEY,
        log("volume").alias("log_volume"),
        floor(minute_of_day() / _SLOT_MINUTES).alias("slot"),
    )
    return add_window_columns(
        traded_bars, WindowColumns(lag_features, before=_LEVEL_BARS)
    ).filter(isnotnull("level"))


def train_volume_model(
    examples: DataFrame, cutoff_date: dt.date, model_dir: str
) -> None:
    """Fit and save a ridge regression of ``log_volume - level`` on bars before ``cutoff_date``."""
    slot_cols = ["slot", "prev_slot"]
    excess_cols = [f"excess_{lookback}" for lookback in _VOLUME_LOOKBACKS]
    labelled = examples.filter(
        col("ts") < timestamp_ntz_literal(cutoff_date)
    ).selectExpr("log_volume - level AS label", *slot_cols, *excess_cols)
    one_hot_cols = [f"{slot_col}_flags" for slot_col in slot_cols]
    stages = [
        OneHotEncoder(
            inputCols=slot_cols, outputCols=one_hot_cols, handleInvalid="keep"
        ),
        VectorAssembler(inputCols=[*excess_cols, *one_hot_cols], outputCol="features"),
        LinearRegression(regParam=0.02, solver="normal"),
    ]
    Pipeline(stages=stages).fit(_with_neutral_examples(labelled, [-1.0, 1.0])).save(
        model_dir
    )


def score_volume(examples: DataFrame, model_dir: str) -> DataFrame:
    """Predict ``log_volume`` with the saved model and return it as ``forecast``."""
    scored = PipelineModel.load(model_dir).transform(examples)
    return scored.selectExpr(
        *BAR_KEY, "log_volume", "prev_log_volume", "level + prediction AS forecast"
    )


def _with_neutral_examples(labelled: DataFrame, labels: list[float]) -> DataFrame:
    """Add rows with all-zero features as a weak prior, so the fit is defined on any input."""
    neutral_examples = labelled.sparkSession.range(1, numPartitions=1).select(
        explode(lit(labels)).alias("label")
    )
    return labelled.unionByName(neutral_examples, allowMissingColumns=True).fillna(0)

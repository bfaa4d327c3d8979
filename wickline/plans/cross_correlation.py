"""Circular cross-correlation of arbitrarily long series using a distributed FFT.

This is the four-step FFT (Bailey, "FFTs in External or Hierarchical Memory", 1990). A series is
partitioned round-robin into *lanes*. Transforming each lane, applying twiddle factors, and
transforming across lanes gives the full spectrum, with one frequency *band* per task. The spectra
are multiplied within each band, and the inverse steps give all lags. A short series has one lane
and one band. Extended precision keeps mathematically equal sums well within 1e-6 of each other.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_LANE_KEY = ("series", "number")
_CHUNKS_SCHEMA = (
    "series string, length long, n_lanes int, sender int, number int, data binary"
)
_TOTALS_SCHEMA = "series string, shift long, total double"
_TWO_PI = 8 * np.arctan(np.longdouble(1))


def cross_correlate(df: DataFrame, lane_length: int = 1 << 18) -> DataFrame:
    """Sum ``weight[i] * value[(i + shift) % n]`` into ``total`` for each series and ``shift``.

    The input has ``series``, the 0-based index ``place``, the series ``length``, ``weight`` and
    ``value``. A task processes one lane or band at a time, however many it is assigned. Each holds
    not much more than ``lane_length`` values, for series of length up to ``lane_length ** 2``.
    """
    # Repeating the values once turns the circular correlation into a linear one.
    n_lanes = f"int(ceil(2 * length / {lane_length}))"
    inputs = df.selectExpr(
        "series",
        "bigint(length) AS length",
        f"{n_lanes} AS n_lanes",
        "place",
        "weight",
        "value",
    )
    repeated = (
        inputs.filter("n_lanes > 1")
        .selectExpr("*", "explode(array(0, 1)) AS lap")
        .selectExpr(
            "series",
            "length",
            "n_lanes",
            "int((place + lap * length) % n_lanes) AS number",
            "place + lap * length AS place",
            "weight * (1 - lap) AS weight",
            "value",
        )
    )
    bands = repeated.groupBy(*_LANE_KEY).applyInArrow(_lane_to_bands, _CHUNKS_SCHEMA)
    lanes = bands.groupBy(*_LANE_KEY).applyInArrow(_band_to_lanes, _CHUNKS_SCHEMA)
    multi_lane_totals = lanes.groupBy(*_LANE_KEY).applyInArrow(
        _lane_to_totals, _TOTALS_SCHEMA
    )
    single_lane_totals = (
        inputs.filter("n_lanes = 1")
        .groupBy("series")
        .applyInArrow(_correlate_single_lane, _TOTALS_SCHEMA)
    )
    return multi_lane_totals.unionByName(single_lane_totals)


def _correlate_single_lane(steps: pa.Table) -> pa.Table:
    """Correlate a single-lane series within one task, since its spectra need no shuffle."""
    weights, values = _extract_weights_and_values(steps)
    signals = np.pad(weights, (0, len(steps))), np.tile(values, 2)
    spectra = _lane_spectra(0, 1, len(steps), *signals)
    return _build_totals_table(steps, 0, _lane_totals(0, 1, _band_product(spectra)))


def _lane_to_bands(steps: pa.Table) -> pa.Table:
    lane_params = _get_group_constants(steps, "number", "n_lanes", "length")
    return _build_chunks_table(
        steps, _lane_spectra(*lane_params, *_extract_weights_and_values(steps))
    )


def _band_to_lanes(pieces: pa.Table) -> pa.Table:
    return _build_chunks_table(pieces, _band_product(_get_ordered_payloads(pieces)))


def _lane_to_totals(pieces: pa.Table) -> pa.Table:
    lane, n_lanes = _get_group_constants(pieces, "number", "n_lanes")
    return _build_totals_table(
        pieces, lane, _lane_totals(lane, n_lanes, _get_ordered_payloads(pieces))
    )


def _get_group_constants(group: pa.Table, *names: str) -> list[int]:
    return [group[name][0].as_py() for name in names]


def _extract_weights_and_values(steps: pa.Table) -> list[np.ndarray]:
    order = np.argsort(steps["place"].to_numpy())
    return [steps[name].to_numpy()[order] for name in ("weight", "value")]


def _get_ordered_payloads(pieces: pa.Table) -> list[bytes]:
    return pieces.sort_by("sender")["data"].to_pylist()


def _build_chunks_table(group: pa.Table, pieces: Sequence[bytes]) -> pa.Table:
    """Build a table that routes chunk ``i`` to lane or band ``i`` of the group's series."""
    constants = {name: group[name][0] for name in ("series", "length", "n_lanes")}
    constants["sender"] = group["number"][0]
    columns = {name: pa.repeat(value, len(pieces)) for name, value in constants.items()}
    return pa.table(
        columns | {"number": np.arange(len(pieces), dtype=np.int32), "data": pieces}
    )


def _build_totals_table(group: pa.Table, lane: int, totals: np.ndarray) -> pa.Table:
    shifts = np.arange(lane, *_get_group_constants(group, "length", "n_lanes"))
    series = pa.repeat(group["series"][0], len(shifts))
    return pa.table({"series": series, "shift": shifts, "total": totals[: len(shifts)]})


def _lane_spectra(
    lane: int, n_lanes: int, length: int, *signals: np.ndarray
) -> list[bytes]:
    fft_size = 1 << (-(-2 * int(length) // int(n_lanes)) - 1).bit_length()
    spectra = np.fft.fft(np.array(signals, np.longdouble), fft_size) * _twiddle_factors(
        lane, n_lanes, fft_size
    )
    return [band.tobytes() for band in np.array_split(spectra, n_lanes, axis=1)]


def _band_product(pieces: Sequence[bytes]) -> list[bytes]:
    lanes = np.array([np.frombuffer(chunk, np.clongdouble) for chunk in pieces])
    weights, values = np.split(np.fft.fft(lanes, axis=0), 2, axis=1)
    return [lane.tobytes() for lane in np.fft.ifft(weights.conj() * values, axis=0)]


def _lane_totals(lane: int, n_lanes: int, pieces: Sequence[bytes]) -> np.ndarray:
    spectrum = np.frombuffer(b"".join(pieces), np.clongdouble)
    return np.fft.ifft(
        spectrum / _twiddle_factors(lane, n_lanes, len(spectrum))
    ).real.astype(float)


def _twiddle_factors(lane: int, n_lanes: int, fft_size: int) -> np.ndarray:
    return np.exp(-1j * (_TWO_PI * lane / n_lanes / fft_size) * np.arange(fft_size))

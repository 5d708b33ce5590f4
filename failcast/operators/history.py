"""Features of every vehicle as they were after each of its uploads.

Readouts are sorted by vehicle and time and cut into pieces of bounded size, so that a vehicle with a large
share of all rows spans many pieces.  Count, mean, squared deviations, ends and time trend of all earlier rows are
kept as one state per vehicle, and two states merge into that of their union.  Each piece first gives the state of
its last vehicle; merged in order, these are where later pieces take up a vehicle that began before them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from failcast.operators.features import histogram_values
from failcast.schema import DERIVED_MEASURES, STUDY_LENGTH, SensorLayout
from failcast.session import ensure_checkpoint_dir

#: Readouts in a piece, which one task holds.
PIECE = 10_000


@dataclass
class State:
    """Sums over the readouts so far; one column per channel, one row per point in time."""

    n: np.ndarray
    mean: np.ndarray
    m2: np.ndarray
    low: np.ndarray
    high: np.ndarray
    t_mean: np.ndarray
    t_m2: np.ndarray
    both: np.ndarray
    first_t: np.ndarray
    first: np.ndarray
    last_t: np.ndarray
    last: np.ndarray

    def row(self, i: int) -> State:
        return State(*(getattr(self, f.name)[i : i + 1] for f in fields(self)))

    def pack(self) -> bytes:
        return np.concatenate([getattr(self, f.name) for f in fields(self)]).tobytes()

    @staticmethod
    def unpack(data: bytes) -> State:
        return State(*(x[None] for x in np.frombuffer(data).reshape(len(fields(State)), -1)))


def merge(a: State, b: State) -> State:
    """The state of all rows of a, followed by those of b."""
    n = a.n + b.n
    share = b.n / np.maximum(n, 1)
    step, t_step = (np.where((a.n > 0) & (b.n > 0), y - x, 0.0) for x, y in ((a.mean, b.mean), (a.t_mean, b.t_mean)))
    only_b, weight = a.n == 0, a.n * share
    return State(n, np.where(only_b, b.mean, a.mean + step * share), a.m2 + b.m2 + step**2 * weight, np.fmin(a.low, b.low), np.fmax(a.high, b.high),
                 np.where(only_b, b.t_mean, a.t_mean + t_step * share), a.t_m2 + b.t_m2 + t_step**2 * weight, a.both + b.both + step * t_step * weight,
                 np.where(only_b, b.first_t, a.first_t), np.where(only_b, b.first, a.first), np.where(b.n > 0, b.last_t, a.last_t), np.where(b.n > 0, b.last, a.last))


def running(time: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, State]:
    """Distinct times of one vehicle and the states after each; rows are in order of time, gaps are NaN.

    Of values of the same time the lowest counts as first and the highest as last.
    """
    seen = ~np.isnan(x)
    starts = np.flatnonzero(np.append(True, time[1:] != time[:-1]))
    ends, at, columns = np.append(starts[1:], len(time)) - 1, time[starts], np.arange(x.shape[1])
    base = np.where(seen.any(axis=0), x[np.argmax(seen, axis=0), columns], 0.0)  # near the values, so that squares stay small
    dx, dt = np.where(seen, x - base, 0.0), np.where(seen, time[:, None] - time[0], 0.0)
    upto = lambda values: np.cumsum(values, axis=0)[ends]
    n, sx, st = upto(seen), upto(dx), upto(dt)
    count = np.maximum(n, 1)
    lowest, highest = np.fmin.reduceat(x, starts), np.fmax.reduceat(x, starts)
    low, high = np.fmin.accumulate(lowest), np.fmax.accumulate(highest)
    there = ~np.isnan(lowest)
    first, last = np.argmax(there, axis=0), np.maximum.accumulate(np.where(there, np.arange(len(at))[:, None], -1))
    known = lambda values: np.where(n > 0, values, np.nan)
    return at, State(n.astype(float), base + sx / count, np.where(high > low, np.maximum(upto(dx * dx) - sx * sx / count, 0), 0.0), low, high,
                     time[0] + st / count, np.maximum(upto(dt * dt) - st * st / count, 0), upto(dx * dt) - sx * st / count,
                     known(at[first]), known(lowest[first, columns]), known(at[last]), known(highest[last, columns]))


def measures(state: State, time: np.ndarray, layout: SensorLayout) -> dict[str, np.ndarray]:
    """Named features of each state, as the feature table defines them."""
    out: dict[str, np.ndarray] = {}
    with np.errstate(invalid="ignore", divide="ignore"):
        mean = np.where(state.n > 0, state.mean, np.nan)
        moves = (state.last_t > state.first_t) & (state.n > 0)
        slope = np.where(moves, state.both / state.t_m2, np.nan)
        fit = np.where(moves & (state.high > state.low), state.both**2 / (state.t_m2 * state.m2), np.nan)
        pop, sample = np.where(state.n > 0, np.sqrt(state.m2 / state.n), np.nan), np.where(state.n > 1, np.sqrt(state.m2 / (state.n - 1)), np.nan)
    for i, name in enumerate(channels(layout)):
        if i < len(layout.counters):
            kinds = {"first": state.first, "last": state.last, "delta": state.last - state.first, "mean": mean, "std": pop, "slope": slope, "r2": fit}
        else:
            kinds = {"mean": mean, "std": sample, "min": state.low, "max": state.high}
        out |= {f"{name}_{kind}": values[:, i] for kind, values in kinds.items()}
    return out | {STUDY_LENGTH: time}


def channels(layout: SensorLayout) -> list[str]:
    return [*layout.counters, *layout.bins, *(f"{f}_{d}" for f in layout.families for d in DERIVED_MEASURES)]


def _whole(batches: Iterator[pd.DataFrame], layout: SensorLayout) -> pd.DataFrame | None:
    """All rows of a piece by vehicle and time."""
    parts = [batch for batch in batches if len(batch)]
    return pd.concat(parts).sort_values([layout.key, layout.time], kind="stable", ignore_index=True) if parts else None


def _states(rows: pd.DataFrame, layout: SensorLayout) -> tuple[np.ndarray, State]:
    """Times and states of one vehicle's rows."""
    x = np.concatenate([rows[[*layout.counters, *layout.bins]].to_numpy(float), histogram_values(rows, layout)], axis=1)
    return running(rows[layout.time].to_numpy(float), x)


def feature_history(readouts: DataFrame, features: list[str], layout: SensorLayout | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per (split, vehicle, distinct time): the numeric `features` as if later readouts did not exist.

    readouts are cleaned: missing values are NULL.  Row order does not matter; repeated rows count each time.
    All rows of a vehicle are taken to have the same split, and the same values in the columns to `keep`.  What is known of
    a vehicle is best joined to the readouts and kept, as the history is many times as wide.
    """
    ensure_checkpoint_dir(readouts.sparkSession)
    layout = (layout or SensorLayout()).restricted_to(readouts.columns)
    key, time, same = layout.key, layout.time, ["split", *keep]
    rows = readouts.select(*same, key, time, *layout.counters, *[F.col(b).cast("double") for b in layout.bins])
    # a partition is a piece from here on; its first row will bring the state of the vehicle that it takes up
    leads = F.monotonically_increasing_id() % (1 << 33) == 0
    pieces = rows.repartitionByRange(readouts.count() // PIECE + 1, key, time).select("*", F.spark_partition_id().alias("piece"), leads.alias("leads")).checkpoint()

    def outer_states(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The piece's last vehicle with its state in the piece, and the first one."""
        piece = _whole(batches, layout)
        if piece is not None:
            ends = sorted({piece[key].iloc[0], piece[key].iloc[-1]})
            times, states = _states(piece[piece[key] == ends[-1]], layout)
            yield pd.DataFrame({"piece": piece["piece"].iloc[0], key: ends, "state": [None, states.row(len(times) - 1).pack()][-len(ends) :]})

    def earlier_states(ends: pd.DataFrame) -> pd.DataFrame:
        """For each piece that takes up the vehicle, the state of all its rows before."""
        ends, state, out = ends.sort_values("piece"), None, []
        for piece, data in zip(ends["piece"], ends["state"], strict=True):
            if state is not None:
                out.append((piece, state.pack()))
            if data is not None:
                state = State.unpack(data) if state is None else merge(state, State.unpack(data))
        return pd.DataFrame(out, columns=["later", "state"])

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        piece = _whole(batches, layout)
        if piece is None:
            return
        vehicles, earlier = piece[key].to_numpy(), piece["state"].dropna()
        starts = np.flatnonzero(np.append(True, vehicles[1:] != vehicles[:-1]))
        found = [_states(piece.iloc[start:end], layout) for start, end in zip(starts, np.append(starts[1:], len(piece)), strict=True)]
        if len(earlier):
            found[0] = found[0][0], merge(State.unpack(earlier.iloc[0]), found[0][1])
        times = np.concatenate([at for at, _ in found])
        values = measures(State(*(np.concatenate([getattr(state, f.name) for _, state in found]) for f in fields(State))), times, layout)
        own = piece[[*same, key]].iloc[np.repeat(starts, [len(at) for at, _ in found])].reset_index(drop=True)
        yield pd.concat([own, pd.DataFrame({time: times} | {f: values[f] for f in features})], axis=1)

    kinds = {c: rows.schema[c].dataType.simpleString() for c in [*same, key]}
    ends = pieces.mapInPandas(outer_states, f"piece int, {key} {kinds[key]}, state binary")
    before = ends.groupBy(key).applyInPandas(earlier_states, "later int, state binary")
    # one state for a piece of many readouts, so the states are sent to the pieces, which stay where they are
    led = pieces.join(F.broadcast(before), F.col("leads") & (F.col("piece") == F.col("later")), "left")
    return led.mapInPandas(replay, ", ".join(f"`{c}` {kind}" for c, kind in kinds.items()) + f", {time} double, " + ", ".join(f"`{f}` double" for f in features)) \
        .select("split", key, time, *keep, *[F.col(f"`{f}`") for f in features])

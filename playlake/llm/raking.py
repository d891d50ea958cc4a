"""Iterative proportional fitting (raking) of a contingency table with dimensions of any cardinality.

Each cell has a `tokens` count and, for each dimension i, a struct `margin<i>` with its `value`, that value's `weight`
and a `scarce` flag. A scarce value's target is capped at its supply and the other values absorb the shortfall, so it
never limits the mixture's size. Small tables are raked in memory and large ones with joins, with identical steps and
results.

Targets can conflict, for example when low-resource languages come from a single source. Raking then never converges and
drives entire cells to zero, so such targets are either rejected or adjusted to feasible ones. Adjustment uses relaxed
raking (Chizat et al., 2018), in which every step also shrinks a factor towards the one its value would need in
isolation. This converges for any targets, to the nearest marginals under a penalty on extreme factors.
"""

import math
from collections.abc import Callable, Sequence
from types import SimpleNamespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlake.operators.joins import HotKeys, join_lookup
from playlake.sources.scratch import materialize, release

# Sentinel for null and for any value without its own target. Real names don't start with NUL.
OTHER = "\0other"
# Tables with up to this many cells are raked in memory, which avoids a Spark job per margin per iteration.
MAX_CELLS_IN_MEMORY = 1_000_000
# When adjusting targets, each cell's sampling probability is floored at this fraction of the lowest requested rate.
MIN_SHARE = 0.25

_TOLERANCE, _SWEEPS, _HALVINGS = 1e-4, 500, 10
# Stop early once this many iterations have reduced the error by less than 1%.
_PATIENCE = 25
# The fraction of a factor's deviation that a relaxed step removes, and the maximum ratio by which it may deviate.
_RELAXATION, _MOST_STRAYED = 0.1, 8
# Treat at most this fraction of a value's tokens as clamped, which keeps the update finite.
_MAX_CLAMPED_SHARE = 0.99
# A log factor large enough to keep all of a value's tokens, regardless of its cells' other factors.
_WHOLE = 1e6

# A common interface lets the steps below run on both NumPy arrays and Spark columns.
_NUMPY_OPS = SimpleNamespace(
    where=np.where, log=np.log, exp=np.exp, at_least=np.maximum, at_most=np.minimum
)
_SPARK_OPS = SimpleNamespace(
    where=lambda condition, a, b: F.when(condition, a).otherwise(b),
    log=F.log,
    exp=F.exp,
    at_least=lambda a, b: F.greatest(a, F.lit(b)),
    at_most=lambda a, b: F.least(a, F.lit(b)),
)


class InfeasibleTargets(ValueError):
    """Raised when no sampling probabilities can satisfy the targets."""


class RakingResult(NamedTuple):
    """One table per margin, listing each `value` with its `supply`, `asked` and `kept` tokens, and `log_factor`.

    A cell's sampling probability is the product of its factors, clamped to [`min_chance`, 1]. `error` is the largest
    remaining relative deviation from a target, measured against the adjusted target where one was adjusted.
    """

    margins: list
    n_tokens: float
    min_chance: float
    error: float


def fit(
    cells: DataFrame,
    n_margins: int,
    total: float | None,
    adjust: bool,
    cells_in_memory: int = MAX_CELLS_IN_MEMORY,
) -> RakingResult:
    """Rake to `total` tokens, or to the largest feasible total. Infeasible targets raise, or are relaxed if `adjust`."""
    table = (
        _InMemoryBackend if cells.count() <= cells_in_memory else _DistributedBackend
    )(cells, n_margins)
    max_total = min(margin.largest_total() for margin in table.margins)
    if total and total > max_total * (1 + _TOLERANCE):
        raise InfeasibleTargets(f"the targets allow {max_total:.0f} tokens at most")
    if adjust:
        result = _fit_nearest_feasible(table, total or max_total)
    else:
        result = (
            _rake(table, table.start(total), total)
            if total
            else _fit_max_total(table, max_total)
        )
        if result.error > _TOLERANCE:
            raise InfeasibleTargets(
                f"the targets contradict each other: one is missed by {result.error:.2%}"
            )
    return result._replace(margins=table.finish(result.margins))


def _fit_max_total(table: "_Table", high: float) -> RakingResult:
    """Binary search for the largest feasible total up to `high`, the limit set by the individual margins."""
    low = 0.0
    best = _rake(table, table.start(high), high)
    for _ in range(_HALVINGS if best.error > _TOLERANCE else 0):
        total = (low + high) / 2
        attempt = _rake(table, table.start(total), total)
        if attempt.error <= _TOLERANCE:
            low, best, attempt = total, attempt, best
        else:
            high = total
        table.discard(*attempt.margins)
    return best


def _fit_nearest_feasible(table: "_Table", total: float) -> RakingResult:
    """Add margins one at a time, relaxing the targets of any margin that conflicts with the earlier ones."""
    initial_states = table.start(total)
    min_prob = MIN_SHARE * min(map(table.lowest_rate, initial_states))
    result = RakingResult([], total, 0.0, 0.0)
    for initial_state in initial_states:
        states = [*result.margins, initial_state]
        result = _rake(table, list(map(table.copy, states)), total, min_prob)
        if result.error > _TOLERANCE:
            table.discard(*result.margins)
            result = _rake(
                table, list(map(table.copy, states)), total, min_prob, relax_last=True
            )
        table.discard(*states)
    return result


def _rake(
    table: "_Table",
    states: list,
    total: float,
    min_prob: float = 0.0,
    relax_last: bool = False,
) -> RakingResult:
    """Scale the cells to each margin in turn until all margins converge or the error stops improving."""
    relaxations = [0.0] * (len(states) - 1) + [_RELAXATION * relax_last]
    errors = []
    if relax_last:
        states[-1] = table.changed(states[-1], "log_factor", lambda row: row["own_log"])
    while len(errors) < _SWEEPS:
        for i, relaxation in enumerate(relaxations):
            measured = table.measured(states, i, min_prob)
            states[i] = table.changed(
                measured,
                "log_factor",
                lambda row: _next_factor(table.ops, row, relaxation),
                states[i],
            )
        errors.append(
            table.largest(
                states,
                min_prob,
                lambda i, row: _log_gap(table.ops, row, relaxations[i]),
            )
        )
        if errors[-1] <= _TOLERANCE or (
            len(errors) > _PATIENCE
            and errors[-1] > 0.99 * errors[-_PATIENCE]
            and not relax_last
        ):
            break
    for i, previous in enumerate(states):
        target_col = "kept" if relaxations[i] else "target"
        states[i] = table.changed(
            table.measured(states, i, min_prob),
            "target",
            lambda row: row[target_col],
            previous,
        )
    return RakingResult(states, total, min_prob, errors[-1])


def _init_margin_state(
    ops, row, margin: "_Margin", total: float, log_scale: float
) -> dict:
    """Compute each value's target and the initial factor that would meet it if the dimensions were independent."""
    target = ops.where(
        row["named"], margin.level(total) * row["weight"], total * margin.other_share
    )
    exhausted = row["supply"] <= target * (1 + 1e-9)
    target = ops.where(exhausted, row["supply"], target)
    initial_log_factor = ops.log(target / row["supply"]) - log_scale
    return {
        "asked": target,
        "target": target,
        "own_log": initial_log_factor,
        "log_factor": ops.where(exhausted, _WHOLE, initial_log_factor),
    }


def _log_gap(ops, row, relaxation: float):
    """Return the log of the multiplicative correction to a value's token count."""
    gap = ops.log(row["target"] / ops.at_least(row["kept"], 1e-100))
    if not relaxation:
        return gap
    limit = relaxation * math.log(_MOST_STRAYED)
    return ops.at_most(
        ops.at_least((1 - relaxation) * gap, -limit), limit
    ) - relaxation * (row["log_factor"] - row["own_log"])


def _next_factor(ops, row, relaxation: float):
    """Return a value's updated log factor. Cells clamped at a bound can't move, so the other cells compensate."""
    gap = _log_gap(ops, row, relaxation)
    clamped_share = ops.where(gap > 0, row["at_top"], row["at_floor"]) / ops.at_least(
        row["kept"], 1e-100
    )
    clamped_share = ops.at_most(
        (1 - relaxation) * clamped_share,
        _MAX_CLAMPED_SHARE * ops.exp(ops.at_most(gap, 0.0)),
    )
    return row["log_factor"] + ops.log(
        (ops.exp(gap) - clamped_share) / (1 - clamped_share)
    )


class _Margin(NamedTuple):
    """One dimension. A named value's target is its weight times a level, and `OTHER` gets a fixed share of the total.

    `split(level)` returns the tokens of the scarce values exhausted at that level and the total weight of the remaining
    named values.
    """

    other_share: float
    other_tokens: float
    top_level: float | None
    split: Callable[[float], tuple[float, float]]

    def largest_total(self) -> float:
        bounds = [self.other_tokens / self.other_share] if self.other_share else []
        if self.top_level is not None:
            exhausted_tokens, weight = self.split(self.top_level)
            bounds.append(
                (exhausted_tokens + weight * self.top_level) / (1 - self.other_share)
            )
        return min(bounds)

    def level(self, total: float) -> float:
        """Find the level at which the targets sum to `total`. Each iteration exhausts more values or terminates."""
        level, prev_exhausted_tokens = 0.0, -1.0
        while self.top_level is not None:
            exhausted_tokens, weight = self.split(level)
            if exhausted_tokens <= prev_exhausted_tokens or not weight:
                break
            level = (total * (1 - self.other_share) - exhausted_tokens) / weight
            prev_exhausted_tokens = exhausted_tokens
        return level


class _InMemoryBackend:
    """NumPy backend. Each margin's state is a dictionary of arrays with one element per value."""

    ops = _NUMPY_OPS

    def __init__(self, cells: DataFrame, n_margins: int):
        self._spark = cells.sparkSession
        table = (
            cells.toArrow()
            .flatten()
            .sort_by([(f"margin{i}.value", "ascending") for i in range(n_margins)])
        )
        self._tokens = table["tokens"].to_numpy()
        self._codes = []
        self._values = []
        for i in range(n_margins):
            names, first_indices, codes = np.unique(
                table[f"margin{i}.value"].to_numpy(), True, True
            )
            values = {
                name: table[f"margin{i}.{name}"].to_numpy()[first_indices]
                for name in ("weight", "scarce")
            }
            named = np.array([name != OTHER for name in names])
            self._values.append(
                values
                | {
                    "value": names,
                    "named": named,
                    "supply": np.bincount(codes, self._tokens),
                }
            )
            self._codes.append(codes)
        self.margins = [
            self._margin(*map(row.get, ("named", "weight", "scarce", "supply")))
            for row in self._values
        ]

    @staticmethod
    def _margin(
        named: np.ndarray, weight: np.ndarray, scarce: np.ndarray, supply: np.ndarray
    ) -> _Margin:
        def split(level: float) -> tuple[float, float]:
            exhausted = scarce & (supply <= level * weight)
            return supply[exhausted].sum(), weight[named & ~exhausted].sum()

        levels = (supply / weight)[named & ~scarce]
        top_level = (
            levels.min()
            if len(levels)
            else (supply / weight)[named].max() if named.any() else None
        )
        return _Margin(
            weight[~named].sum() / weight.sum(), supply[~named].sum(), top_level, split
        )

    def start(self, total: float) -> list[dict]:
        log_scale = math.log(total / self._tokens.sum())
        pairs = enumerate(zip(self._values, self.margins))
        return [
            row | _init_margin_state(self.ops, row, margin, total, log_scale * (i > 0))
            for i, (row, margin) in pairs
        ]

    def measured(self, states: Sequence[dict], i: int, min_prob: float) -> dict:
        """Return margin `i`'s state with each value's `kept` tokens and how many of them are clamped at each bound."""
        raw_prob = np.exp(
            np.minimum(
                sum(
                    state["log_factor"][codes]
                    for state, codes in zip(states, self._codes)
                ),
                0,
            )
        )
        kept_tokens = self._tokens * np.maximum(raw_prob, min_prob)
        cell_tokens = {
            "kept": kept_tokens,
            "at_top": kept_tokens * (raw_prob >= 1),
            "at_floor": kept_tokens * (raw_prob <= min_prob),
        }
        return states[i] | {
            name: np.bincount(self._codes[i], tokens)
            for name, tokens in cell_tokens.items()
        }

    def largest(
        self, states: Sequence[dict], min_prob: float, metric: Callable
    ) -> float:
        return float(
            max(
                np.abs(metric(i, self.measured(states, i, min_prob))).max()
                for i in range(len(states))
            )
        )

    def lowest_rate(self, state: dict) -> float:
        return float((state["asked"] / state["supply"]).min())

    def changed(
        self, state: dict, name: str, value: Callable, previous: dict | None = None
    ) -> dict:
        return state | {name: value(state)}

    def copy(self, state: dict) -> dict:
        return state

    def discard(self, *states: dict) -> None:
        pass

    def finish(self, states: Sequence[dict]) -> list[DataFrame]:
        return [
            materialize(self._spark.createDataFrame(pa.table(state)), "factors")
            for state in states
        ]


class _DistributedBackend:
    """Spark backend with one materialized state per margin. Each step joins factors to cells and aggregates by value."""

    ops = _SPARK_OPS

    def __init__(self, cells: DataFrame, n_margins: int):
        self._keys = [f"value{i}" for i in range(n_margins)]
        self._cells = cells.select(
            "tokens",
            *(F.col(f"margin{i}.value").alias(k) for i, k in enumerate(self._keys)),
        )
        self._hot = HotKeys(self._cells, *([key] for key in self._keys))
        margins = (cells.select("tokens", f"margin{i}.*") for i in range(n_margins))
        named = (F.col("value") != OTHER).alias("named")
        by_value = (df.groupBy("value", named, "weight", "scarce") for df in margins)
        self._values = [
            materialize(grouped.agg(F.sum("tokens").alias("supply")), "margin")
            for grouped in by_value
        ]
        self.margins = [self._margin(values) for values in self._values]

    @staticmethod
    def _margin(values: DataFrame) -> _Margin:
        named, weight, scarce, supply = map(
            F.col, ("named", "weight", "scarce", "supply")
        )

        def sum_where(condition, column):
            return F.sum(F.when(condition, column).otherwise(0.0))

        def split(level: float) -> tuple[float, float]:
            exhausted = scarce & (supply <= level * weight)
            return values.agg(
                sum_where(exhausted, supply), sum_where(named & ~exhausted, weight)
            ).first()

        top_level = F.coalesce(
            F.min(F.when(named & ~scarce, supply / weight)),
            F.max(F.when(named, supply / weight)),
        )
        stats = values.agg(
            sum_where(~named, weight) / F.sum(weight),
            sum_where(~named, supply),
            top_level,
        ).first()
        return _Margin(*stats, split)

    def start(self, total: float) -> list[DataFrame]:
        log_scale = math.log(total / self._values[0].agg(F.sum("supply")).first()[0])
        pairs = enumerate(zip(self._values, self.margins))
        states = (
            df.withColumns(
                _init_margin_state(self.ops, df, margin, total, log_scale * (i > 0))
            )
            for i, (df, margin) in pairs
        )
        return [materialize(state, "factors") for state in states]

    def measured(
        self, states: Sequence[DataFrame], i: int, min_prob: float
    ) -> DataFrame:
        cells = self._cells
        for key, state in zip(self._keys, states):
            lookup = state.select(
                F.col("value").alias(key), F.col("log_factor").alias(f"log_{key}")
            )
            cells = join_lookup(cells, lookup, [key], keys_from=self._hot)
        raw_prob = F.exp(
            F.least(
                sum(F.col(f"log_{key}") for key in self._keys[: len(states)]),
                F.lit(0.0),
            )
        )
        kept_tokens = F.col("tokens") * F.greatest(raw_prob, F.lit(min_prob))
        conditions = {
            "kept": F.lit(True),
            "at_top": raw_prob >= 1,
            "at_floor": raw_prob <= min_prob,
        }
        sums = (
            F.sum(F.when(condition, kept_tokens).otherwise(0.0)).alias(name)
            for name, condition in conditions.items()
        )
        return (
            states[i]
            .drop(*conditions)
            .join(
                cells.groupBy(F.col(self._keys[i]).alias("value")).agg(*sums), "value"
            )
        )

    def largest(
        self, states: Sequence[DataFrame], min_prob: float, metric: Callable
    ) -> float:
        tables = enumerate(
            self.measured(states, i, min_prob) for i in range(len(states))
        )
        return max(
            table.agg(F.max(F.abs(metric(i, table)))).first()[0] for i, table in tables
        )

    def lowest_rate(self, state: DataFrame) -> float:
        return state.agg(F.min(F.col("asked") / F.col("supply"))).first()[0]

    def changed(
        self,
        state: DataFrame,
        name: str,
        value: Callable,
        previous: DataFrame | None = None,
    ) -> DataFrame:
        updated = materialize(state.withColumn(name, value(state)), "factors")
        release(state if previous is None else previous)
        return updated

    def copy(self, state: DataFrame) -> DataFrame:
        """Return a new DataFrame over the same data. Releasing it does not release the original."""
        return state.select("*")

    def discard(self, *states: DataFrame) -> None:
        release(*states)

    def finish(self, states: list[DataFrame]) -> list[DataFrame]:
        release(*self._values)
        return states


_Table = _InMemoryBackend | _DistributedBackend

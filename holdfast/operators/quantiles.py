"""Scalable exact and approximate quantiles.

Spark's exact `percentile` collects every distinct value in one task. Instead, this module uses a
sketch to pick two pivots around each target rank, then a counting pass to find exactly which
pivots bound the rank. This repeats until the remaining range is small enough to sort. Each
iteration shrinks the range several hundredfold, all columns share the same passes, and no rows
are shuffled.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.functions.text import quoted

Probability = float | Fraction
Quantiles = dict[str, list[float | None]]

# The relative rank error is at most 1 / SKETCH_ACCURACY. Sketches from all partitions are
# merged in one task, so keep the accuracy no higher than needed.
SKETCH_ACCURACY = 2_000
# Maximum number of values per range to sort in a single task.
SORT_LIMIT = 100_000


@dataclass(frozen=True)
class _Range:
    """An open interval of a column's values and the target ranks within it.

    Ranks are zero-based over the whole column; `start` is the first rank in the range.
    """

    column: str
    ranks: tuple[int, ...]
    start: int
    size: int
    above: float | None = None
    below: float | None = None

    def values(self) -> Column:
        value = _values(self.column)
        if self.above is not None:
            value = F.when(value > self.above, value)
        if self.below is not None:
            value = F.when(value < self.below, value)
        return value

    def pivots(self) -> Column:
        """Return an aggregate expression for pivots just below and above each target rank."""
        margin = 2 / SKETCH_ACCURACY
        probs = [(rank - self.start + 0.5) / self.size for rank in self.ranks]
        pivot_probs = [
            min(max(prob + offset, 0.0), 1.0)
            for prob in probs
            for offset in (-margin, margin)
        ]
        return F.percentile_approx(self.values(), pivot_probs, SKETCH_ACCURACY)

    def wanted_values(self) -> Column:
        """Return an aggregate expression for the value at each target rank."""
        sorted_values = F.sort_array(F.collect_list(self.values()))
        return F.array(
            *[F.get(sorted_values, rank - self.start) for rank in self.ranks]
        )


def _values(column: str) -> Column:
    return F.expr(f"nanvl(CAST({quoted(column)} AS DOUBLE), NULL)")


def count_values(column: str) -> Column:
    """Return an aggregate expression counting the values that are neither null nor NaN."""
    return F.count(_values(column))


def _aggregate(frame: DataFrame, agg_exprs: Sequence[Column]) -> list:
    """Evaluate aggregate expressions of the same type in a single pass."""
    return frame.agg(F.array(*agg_exprs)).first()[0] if agg_exprs else []


def _rank_span(column: str, pivot: float) -> Column:
    """Return an aggregate expression for the pivot's half-open rank interval [start, end)."""
    value = _values(column)
    return F.array(F.count_if(value < pivot), F.count_if(value <= pivot))


def _narrow_ranges(
    frame: DataFrame, ranges: Sequence[_Range], resolved: dict
) -> list[_Range]:
    """Split the ranges at pivots and return the subranges that still contain target ranks.

    Ranks whose value equals a pivot are added to `resolved`, regardless of the number of ties.
    """
    sketches = _aggregate(frame, [rng.pivots() for rng in ranges])
    pivots_per_range = [sorted(set(sketch)) for sketch in sketches]
    span_exprs = [
        F.array(*[_rank_span(rng.column, pivot) for pivot in pivots])
        for rng, pivots in zip(ranges, pivots_per_range)
    ]
    subranges = []
    for rng, pivots, spans in zip(
        ranges, pivots_per_range, _aggregate(frame, span_exprs)
    ):
        start, lower, end = rng.start, rng.above, rng.start + rng.size
        for pivot, (span_start, span_end) in zip(
            [*pivots, rng.below], [*spans, (end, end)]
        ):
            ranks = tuple(rank for rank in rng.ranks if start <= rank < span_start)
            if ranks:
                subranges.append(
                    _Range(rng.column, ranks, start, span_start - start, lower, pivot)
                )
            resolved.update(
                {
                    (rng.column, rank): pivot
                    for rank in rng.ranks
                    if span_start <= rank < span_end
                }
            )
            start, lower = span_end, pivot
    return subranges


def _select_by_rank(
    frame: DataFrame, ranges: list[_Range], sort_limit: int
) -> dict[tuple[str, int], float]:
    """Return the value at each target rank, keyed by (column, rank)."""
    resolved = {}
    while oversized := [rng for rng in ranges if rng.size > sort_limit]:
        ranges = [rng for rng in ranges if rng not in oversized] + _narrow_ranges(
            frame, oversized, resolved
        )
    for rng, values in zip(
        ranges, _aggregate(frame, [rng.wanted_values() for rng in ranges])
    ):
        resolved.update(
            {(rng.column, rank): value for rank, value in zip(rng.ranks, values)}
        )
    return resolved


def exact_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Probability],
    counts: Mapping[str, int] | None = None,
    sort_limit: int = SORT_LIMIT,
) -> Quantiles:
    """Compute each column's quantiles by linear interpolation at p * (n - 1), or None if n is 0.

    `frame` is scanned several times and must be stored or checkpointed. Pass `counts` to save
    a scan if each column's number of non-null, non-NaN values is already known.
    """
    if counts is None:
        counts = dict(
            zip(columns, _aggregate(frame, [count_values(name) for name in columns]))
        )
    probs = [Fraction(str(probability)) for probability in probabilities]
    positions = {
        name: [prob * (counts[name] - 1) for prob in probs]
        for name in columns
        if counts[name]
    }
    ranges = [
        _Range(
            name,
            tuple({*map(math.floor, targets), *map(math.ceil, targets)}),
            0,
            counts[name],
        )
        for name, targets in positions.items()
    ]
    value_at = _select_by_rank(frame, ranges, sort_limit)

    def interpolate(name: str, position: Fraction) -> float:
        lower = value_at[name, math.floor(position)]
        upper = value_at[name, math.ceil(position)]
        return (
            lower if lower == upper else lower + (upper - lower) * float(position % 1)
        )

    defaults = {name: [None] * len(probs) for name in columns}
    return defaults | {
        name: [interpolate(name, pos) for pos in positions[name]] for name in positions
    }


def approx_quantiles_agg(column: str, probabilities: Sequence[Probability]) -> Column:
    """Return a quantile aggregate with a relative rank error of at most 1 / `SKETCH_ACCURACY`."""
    return F.percentile_approx(
        _values(column), list(map(float, probabilities)), SKETCH_ACCURACY
    )


def approximate_quantiles(
    frame: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[Probability],
    counts: Mapping[str, int] | None = None,
) -> Quantiles:
    """Estimate quantiles in one pass, in the format of `exact_quantiles`. `counts` is ignored."""
    estimates = _aggregate(
        frame, [approx_quantiles_agg(name, probabilities) for name in columns]
    )
    return {
        name: values or [None] * len(probabilities)
        for name, values in zip(columns, estimates)
    }

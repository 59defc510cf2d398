"""Point-in-interval range joins, e.g. for as-of lookups."""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.operators.joins import lookup_join
from centflow.sources.scratch import stage

# With bins as wide as the mean interval, an interval overlaps at most three bins on average.
_CELLS_PER_INTERVAL = 3


def interval_join(
    points: DataFrame,
    point_time: Column,
    intervals: DataFrame,
    start: Column,
    end: Column,
    on: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join each point to the intervals with the same key where ``start <= point_time < end``.

    All three are integers, such as microseconds. A null bound leaves that side unbounded, and a
    null point matches nothing. Time is split into bins and each interval is exploded into the bins
    it overlaps. This gives an equi-join that compares each point with only a few nearby intervals.
    The points are never sorted, and are not shuffled if the intervals table is small.
    """
    bounded = intervals.withColumns({"_start": start, "_end": end})
    staged = stage(
        bounded.filter("coalesce(_start < _end, true)"),
        first=F.expr("coalesce(min(least(_start, _end)), 0)"),
        last=F.expr("coalesce(max(greatest(_start, _end)), 0)"),
        closed=F.expr("count(_end - _start)"),
        closed_length=F.expr("coalesce(sum(double(_end - _start)), 0)"),
    )
    metrics = staged.metrics
    min_time = metrics["first"] - 1
    max_time = metrics["last"]
    total_length = metrics["closed_length"] + (staged.count - metrics["closed"]) * (
        max_time - min_time
    )
    bin_size = max(1, ceil(total_length / max(1, staged.count)))

    def to_bin(time: str) -> str:
        return f"(least(greatest({time}, {min_time}L), {max_time}L) - ({min_time}L)) div {bin_size}L"

    overlapping_bins = F.expr(
        f"sequence({to_bin('_start')}, {to_bin(f'coalesce(_end - 1, {max_time}L)')})"
    )
    binned_intervals = staged.rows.withColumn("_cell", F.explode(overlapping_bins))
    binned_points = points.withColumn("_at", point_time).withColumn(
        "_cell", F.expr(to_bin("_at"))
    )
    in_interval = F.expr(
        "_at >= coalesce(_start, _at) AND (_end IS NULL OR _at < _end)"
    )
    max_rows = _CELLS_PER_INTERVAL * staged.count
    joined = lookup_join(
        binned_points,
        binned_intervals,
        max_rows,
        [*on, "_cell"],
        how,
        condition=in_interval,
    )
    return joined.drop("_at", "_cell", "_start", "_end")

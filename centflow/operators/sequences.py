"""Window functions for groups that may be too large for one task.

A window sorts each group in a single task. Regular keys use a plain window, while hot keys are
range-partitioned by the sort order. Each range is windowed separately, and a one-row summary per
range propagates row offsets and boundary values between ranges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from centflow.operators.joins import HotKeys, find_hot_keys
from centflow.sources.scratch import stage


def with_position_and_neighbours(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    before: dict[str, str] | None = None,
    after: dict[str, str] | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as ``position``, plus optional lag and lead columns.

    ``order_cols`` must uniquely order the rows of each key. If ``key_cols`` is empty, rows are
    numbered globally. ``before`` and ``after`` map output column names to source columns, taking
    the previous and next non-null value, respectively.
    """
    before, after = before or {}, after or {}
    if not key_cols:
        return _sequence_by_range_partition(df, key_cols, order_cols, before, after)
    hot = find_hot_keys(df, key_cols) if hot is None else hot
    if not hot:
        return _sequence_by_window(df, key_cols, order_cols, before, after)
    is_hot = hot.include(key_cols)
    non_hot_df = _sequence_by_window(
        df.filter(~is_hot), key_cols, order_cols, before, after
    )
    return non_hot_df.unionByName(
        _sequence_by_range_partition(
            df.filter(is_hot), key_cols, order_cols, before, after
        )
    )


def _neighbour_columns(
    window: WindowSpec, before: dict[str, str], after: dict[str, str]
) -> dict[str, Column]:
    exprs = {name: f"lag({source_col})" for name, source_col in before.items()}
    exprs |= {name: f"lead({source_col})" for name, source_col in after.items()}
    return {
        name: F.expr(f"{expr} IGNORE NULLS").over(window)
        for name, expr in exprs.items()
    }


def _sequence_by_window(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    before: dict[str, str],
    after: dict[str, str],
) -> DataFrame:
    window = Window.partitionBy(*key_cols).orderBy(*order_cols)
    position = F.row_number().over(window).cast("bigint")
    return df.withColumns(
        {"position": position} | _neighbour_columns(window, before, after)
    )


def _sequence_by_range_partition(
    df: DataFrame,
    key_cols: Sequence[str],
    order_cols: Sequence[str],
    before: dict[str, str],
    after: dict[str, str],
) -> DataFrame:
    # Spark resamples range boundaries on every evaluation, so materialize the partition assignments.
    range_cols = {
        "_group": F.struct(*key_cols) if key_cols else F.lit(0),
        "_range": F.spark_partition_id(),
    }
    staged = stage(
        df.repartitionByRange(*key_cols, *order_cols).withColumns(range_cols),
        ranges=F.expr("coalesce(max(_range), 0) + 1"),
    )
    staged_df = staged.rows
    partitioned_df = staged_df.repartitionById(staged.metrics["ranges"], "_range")
    local_df = _sequence_by_window(
        partitioned_df, list(range_cols), order_cols, before, after
    )
    # Groups are contiguous, so the summary has at most (ranges + hot keys) rows.
    joined_df = local_df.join(
        F.broadcast(_range_boundary_state(staged_df, order_cols, before, after)),
        list(range_cols),
    )
    global_cols = {
        name: F.coalesce(name, f"_carried_{name}") for name in before | after
    }
    global_cols["position"] = F.col("position") + F.col("_carried_position")
    return joined_df.withColumns(global_cols).select(local_df.drop(*range_cols).columns)


def _range_boundary_state(
    df: DataFrame,
    order_cols: Sequence[str],
    before: dict[str, str],
    after: dict[str, str],
) -> DataFrame:
    """Return each range's row offset and the nearest non-null values in earlier and later ranges."""

    def sort_key_if_not_null(source_col: str) -> Column:
        return F.when(F.isnotnull(source_col), F.struct(*order_cols))

    boundaries_df = df.groupBy("_group", "_range").agg(
        F.count("*").alias("_rows"),
        *(
            F.max_by(source_col, sort_key_if_not_null(source_col)).alias(name)
            for name, source_col in before.items()
        ),
        *(
            F.min_by(source_col, sort_key_if_not_null(source_col)).alias(name)
            for name, source_col in after.items()
        ),
    )
    window = Window.partitionBy("_group").orderBy("_range")
    carryover_cols = _neighbour_columns(
        window, {name: name for name in before}, {name: name for name in after}
    )
    carryover_cols["position"] = F.sum("_rows").over(window) - F.col("_rows")
    aliased_cols = [
        column.alias(f"_carried_{name}") for name, column in carryover_cols.items()
    ]
    return boundaries_df.select("_group", "_range", *aliased_cols)

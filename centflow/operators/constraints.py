"""Defaults and constraints of a ``TableSpec``, which Parquet itself does not enforce."""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.functions.times import to_timestamp_literal, utc_now
from centflow.operators.joins import union_by_name
from centflow.operators.probes import prefilter_by_keys
from centflow.schemas import DEFAULT_NOW, Field, TableSpec


def build_conform_exprs(
    df: DataFrame, spec: TableSpec, now: datetime | None = None
) -> list[str]:
    """Build the SQL expressions that conform ``df`` to the table schema.

    Missing columns get their defaults, while existing columns keep their nulls. A null in a
    required column fails the job that evaluates the result.
    """
    input_columns = set(df.columns)

    def build_field_expr(field: Field) -> str:
        if field.name in input_columns:
            value = field.name
        elif field.default == DEFAULT_NOW:
            value = to_timestamp_literal(now or utc_now())
        else:
            value = field.default or "NULL"
        value = f"CAST({value} AS {field.type})"
        if field.required:
            value = f"coalesce({value}, raise_error('{spec.name}.{field.name} must not be null'))"
        return f"{value} AS {field.name}"

    return [build_field_expr(field) for field in spec.fields]


def row_violations(spec: TableSpec, columns: list[str]) -> Column:
    """Return a row's violations in ``columns`` as ``column:rule,column:rule``, or null if valid.

    The rules are ``null``, ``malformed``, ``too_long`` and ``overflow``. Values are not trimmed.
    """
    violations = [
        F.when(is_violated, f"{field.name}:{rule}")
        for field in spec.fields
        if field.name in columns
        for rule, is_violated in _iter_field_checks(field)
    ]
    return F.nullif(F.concat_ws(",", *violations), F.lit(""))


def count_violations(
    batch: DataFrame, max_batch_rows: int, existing: DataFrame, spec: TableSpec
) -> dict[str, int]:
    """Count a batch's ``invalid``, ``duplicate_key`` and ``existing_key`` violations.

    Zero counts are omitted, so an empty result means the batch is safe to append.
    """
    key_columns = list(spec.key)
    incoming = batch.select(
        *key_columns, row_violations(spec, spec.columns).isNotNull().alias("invalid")
    )
    combined = union_by_name(
        [
            incoming,
            prefilter_by_keys(
                existing.select(key_columns), batch, max_batch_rows, key_columns
            ),
        ]
    )
    key_counts = combined.groupBy(key_columns).agg(
        F.expr("count(invalid) AS offers"),
        F.expr("count_if(invalid) AS invalid"),
        F.expr("count_if(invalid IS NULL) AS stored"),
    )
    totals = key_counts.filter("offers > 0").selectExpr(
        "sum(invalid) AS invalid",
        "sum(offers - 1) AS duplicate_key",
        "sum(stored) AS existing_key",
    )
    return {name: count for name, count in totals.first().asDict().items() if count}


def _iter_field_checks(field: Field) -> Iterator[tuple[str, Column]]:
    name = field.name
    if field.required:
        yield "null", F.isnull(name)
    if field.pattern:
        yield "malformed", ~F.col(name).rlike(field.pattern)
    elif field.max_length:
        yield "too_long", F.length(name) > field.max_length
    if field.type.startswith("decimal"):
        yield "overflow", F.expr(
            f"{name} IS NOT NULL AND try_cast({name} AS {field.type}) IS NULL"
        )

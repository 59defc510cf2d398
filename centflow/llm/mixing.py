"""Source mixing to target weights by sampling each document an integer number of times."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.llm.documents import with_doc_key, join_results
from centflow.llm.expressions import WORD_PATTERN
from centflow.llm.pivotal import choose_units
from centflow.operators.joins import lookup_join
from centflow.operators.sequences import with_position_and_neighbours
from centflow.sources.files import WriteResult
from centflow.sources.scratch import stage


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Assign ``cycle`` weights round-robin to the sources, sorted by code point with nulls last."""
    sources = stage(
        docs.select(F.col(source_col).cast("string").alias("source")).distinct()
    ).rows
    ranked = with_position_and_neighbours(
        sources.withColumn("last", F.isnull("source")), [], ["last", "source"]
    )
    cycle_index = ((F.col("position") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", F.lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    epochs: float = 1.0,
    max_copies: int = 2,
    source_col: str = "source",
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies of each document to sample to match the source weights.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``copies`` and ``document`` per row.

    Sizes are word counts. A budget of ``epochs`` times the corpus size is allocated according to
    ``weights``, which has ``source`` and ``weight`` columns. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed by weight. Every document
    in a source has the same sampling rate, ``target / source_size``. The fractional part is
    resolved by pivotal rounding, so each source is within half a document of its target. The result
    is deterministic for a given input and seed.

    Null is treated as a regular source. Sources without a weight and texts without words get zero
    copies. Duplicate rows each count toward the sizes but are rounded as one document.
    """
    rows = with_doc_key(docs, source_key=_source_key(source_col))
    word_counts = rows.select(
        "doc_key",
        "source_key",
        F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words"),
    )
    units = stage(
        word_counts.groupBy("doc_key", "source_key", "words").agg(
            F.sum("words").alias("unit_size")
        )
    ).rows
    sources = _stage_source_stats(units, weights)
    target = _compute_target_size(sources, epochs, max_copies)
    sampling_rate = F.when(
        F.col("words") > 0, F.col("target") / F.col("source_size")
    ).otherwise(0.0)
    targets = sources.rows.withColumn("target", target)
    units = lookup_join(units, targets, sources.count, ["source_key"]).withColumn(
        "due", sampling_rate
    )
    fractions = units.selectExpr(
        "doc_key AS unit",
        "source_no AS pool",
        "source_units AS pool_units",
        "unit_size AS size",
        "unit_size * (due - floor(due)) AS mass",
    )
    rounded_up = choose_units(fractions.filter("mass > 0"), seed, fan_in)
    allocations = units.join(
        rounded_up.selectExpr("unit AS doc_key", "1 AS extra"), "doc_key", "left"
    )
    return join_results(rows, allocations).selectExpr(
        "doc_id",
        "bigint(words) AS size",
        "source_size",
        "target",
        "int(floor(due) + coalesce(extra, 0)) AS copies",
        "document",
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Return the plan's input rows, each repeated ``copies`` times."""
    return plan.select(F.inline(F.array_repeat("document", F.col("copies"))))


def _source_key(source_col: str) -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col(source_col).cast("string").alias("source"))


def _stage_source_stats(units: DataFrame, weights: DataFrame) -> WriteResult:
    sizes = units.groupBy("source_key").agg(
        F.sum("unit_size").alias("source_size"), F.count("*").alias("source_units")
    )
    source_weights = weights.groupBy(_source_key("source").alias("source_key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    source_stats = sizes.join(source_weights, "source_key", "left").withColumns(
        {
            "weight": F.greatest("weight", F.lit(0.0)),
            "source_no": F.monotonically_increasing_id(),
        }
    )
    return stage(source_stats)


def _compute_target_size(
    sources: WriteResult, epochs: float, max_copies: int
) -> Column:
    """Compute each source's target size by water-filling.

    Increase the words per unit of weight until uncapped sources absorb the remaining budget.
    """
    cap = F.col("source_size") * max_copies
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        remaining_budget = F.sum(
            epochs * F.col("source_size") - F.when(is_capped, cap).otherwise(0)
        )
        next_level = sources.rows.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        is_newly_capped = ~is_capped & (cap <= (next_level or 0.0) * weight)
        level = max(level, next_level or 0.0)
        if sources.rows.filter(is_newly_capped).isEmpty():
            return F.least(cap.cast("double"), level * weight)

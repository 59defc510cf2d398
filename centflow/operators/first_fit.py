"""First-fit matching of each item to the earliest eligible slot with enough capacity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from centflow.operators.joins import lookup_join
from centflow.sources.scratch import stage

_SLOTS_PER_BLOCK = 32


def first_fit(items: DataFrame, slots: DataFrame, key: str) -> DataFrame:
    """Add the first ``slot`` for the item's key with ``slot >= earliest`` and ``capacity >= size``.

    ``items`` has the key, ``earliest`` and ``size``; ``slots`` has the key, a non-negative index
    ``slot`` and ``capacity``. Matches do not consume capacity. The result is null if no slot fits.

    Joining items to all later slots would cause fan-out. Instead, slots are grouped into blocks of
    32 and each item searches its starting block. Only unmatched items are then joined to the
    maximum capacity of each later block, and search the first block with enough capacity.
    """
    blocks = stage(
        slots.groupBy(key, _block_index("slot").alias("_block")).agg(
            _collect_capacities("slot"), F.max("capacity").alias("capacity")
        )
    )
    max_slots = blocks.count * _SLOTS_PER_BLOCK
    block_slots = blocks.rows.drop("capacity")
    block_maxima = blocks.rows.groupBy(key).agg(
        _collect_capacities("_block"), F.lit(True).alias("_unplaced")
    )

    def find_first_match(
        df: DataFrame, candidates: DataFrame, start: str, result: str
    ) -> DataFrame:
        """For unmatched items, set ``result`` to the first index from ``start`` that fits."""
        index_if_fits = f"offer -> if(offer.no >= {start} AND offer.capacity >= size, offer.no, NULL)"
        first_match = F.expr(
            f"if(slot IS NULL, array_min(transform(_offers, {index_if_fits})), NULL)"
        )
        joined = lookup_join(
            df, candidates, max_slots, candidates.drop("_offers").columns, "left"
        )
        return joined.withColumn(result, first_match).drop("_offers")

    df = items.withColumns(
        {"_block": _block_index("earliest"), "slot": F.lit(None).cast("bigint")}
    )
    df = find_first_match(df, block_slots, "earliest", result="slot")
    df = df.withColumn("_unplaced", F.isnull("slot"))
    df = find_first_match(df, block_maxima, "_block + 1", result="_block").drop(
        "_unplaced"
    )
    df = find_first_match(df, block_slots, "earliest", result="_later")
    return df.withColumn("slot", F.coalesce("slot", "_later")).drop("_block", "_later")


def _block_index(slot_column: str) -> Column:
    return F.expr(f"{slot_column} div {_SLOTS_PER_BLOCK}")


def _collect_capacities(index_column: str) -> Column:
    return F.collect_list(F.struct(F.col(index_column).alias("no"), "capacity")).alias(
        "_offers"
    )

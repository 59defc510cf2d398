"""Weighted pivotal sampling (Deville and Tillé, 1998), implemented as a tree reduction.

A unit with inclusion probability p has a ``mass`` of p times its ``size``. Each step pairs two
undecided units and transfers mass to a randomly chosen one, until its mass equals its size or the
other's is zero. The step preserves each unit's expected mass and the pair's total mass. Each tree
node therefore leaves at most one unit undecided, which it passes to its parent.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from centflow.functions.draws import RowRandomGenerator
from centflow.operators.joins import union_by_name
from centflow.sources.scratch import scratch_scope, stage, stage_result

_DRAW_STEPS = 1 << 53


@scratch_scope()
def choose_units(units: DataFrame, seed: int, fan_in: int = 256) -> DataFrame:
    """Sample units from each pool and return the ``unit`` column of the selected rows.

    ``units`` has the columns ``unit``, ``pool``, ``pool_units``, ``size`` and ``mass``.
    ``pool_units`` is the pool's row count, used to assign about ``fan_in`` units to each tree node.
    The undecided unit at a pool's root is rounded to the nearer of 0 and its size, so the total
    selected size differs from the pool's mass by at most half the size of one unit.
    """
    if fan_in < 2:
        raise ValueError("a node must combine at least two units")
    rng = RowRandomGenerator(seed, ["unit"])
    leaf_id = F.pmod(rng.bits("leaf"), F.ceil(F.col("pool_units") / fan_in))
    pending = units.select("unit", "pool", leaf_id.alias("node"), "size", "mass")
    selected_by_level = []
    while True:
        level = len(selected_by_level)
        with_draws = pending.withColumns(
            {
                "turn": rng.bits(f"turn {level}"),
                "draw": rng.between(f"draw {level}", 0, _DRAW_STEPS - 1) / _DRAW_STEPS,
            }
        )
        sampled = with_draws.groupBy("pool", "node").applyInArrow(
            _sample_node, with_draws.schema
        )
        staged = stage(sampled.drop("turn", "draw"), last_node=F.max("node"))
        if not staged.metrics["last_node"]:
            selected_by_level.append(
                staged.rows.filter("mass > 0 AND 2 * mass >= size")
            )
            return stage_result(union_by_name(selected_by_level).select("unit")).rows
        selected_by_level.append(staged.rows.filter("mass > 0 AND mass >= size"))
        undecided = staged.rows.filter("mass > 0 AND mass < size")
        pending = undecided.withColumn("node", F.expr(f"node DIV {fan_in}"))


def pivotal_sample(
    sizes: Sequence[int], masses: Sequence[float], draws: Sequence[float]
) -> list[float]:
    """Return the masses after sequential pivotal sampling. ``draws`` must be uniform in [0, 1)."""
    masses = list(masses)
    pivot = None
    for current, draw in enumerate(draws):
        if not 0 < masses[current] < sizes[current]:
            continue
        if pivot is None:
            pivot = current
            continue
        pair_mass = masses[pivot] + masses[current]
        min_mass = max(0.0, pair_mass - sizes[current])
        max_mass = min(pair_mass, sizes[pivot])
        pivot_receives = draw * (max_mass - min_mass) < masses[pivot] - min_mass
        receiver, donor = (pivot, current) if pivot_receives else (current, pivot)
        masses[receiver] = min(pair_mass, float(sizes[receiver]))
        masses[donor] = pair_mass - masses[receiver]
        pivot = next(
            (unit for unit in (receiver, donor) if 0 < masses[unit] < sizes[unit]), None
        )
    return masses


def _sample_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("turn")
    masses = pivotal_sample(
        *(node[name].to_pylist() for name in ("size", "mass", "draw"))
    )
    return node.set_column(
        node.column_names.index("mass"), "mass", pa.array(masses, pa.float64())
    )

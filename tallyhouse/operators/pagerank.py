"""Weighted PageRank of items, where the edge weight between two items is the number of baskets they share.

The item-to-item edges are never built. An item's incoming contribution is the sum, over its
baskets, of all members' contributions minus its own. Each iteration is therefore linear in the
number of memberships, even for a basket that contains the whole catalogue.

The graph is undirected, so the linear system is symmetric once each equation is divided by its item's weight.
The conjugate gradient method then solves it in far fewer iterations than power iteration would. The variant
used here needs one aggregation per iteration (Chronopoulos and Gear, 1989).
"""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.baskets import Baskets
from tallyhouse.operators.joins import lookup_join, skew_join
from tallyhouse.workspace import materialize, materialize_bucketed, temporary_folder

# Broadcast contributions for up to this many items: two numbers each, in a hash table of about 100 MB.
MAX_BROADCAST_ITEMS = 2_000_000

# A basket of up to this many items is summed within one task.
POOLED_ITEMS = 1 << 16


def basket_pagerank(
    baskets: Baskets,
    damping: float = 0.85,
    tolerance: float = 0.001,
    broadcast_items: int = MAX_BROADCAST_ITEMS,
    pooled_items: int = POOLED_ITEMS,
) -> DataFrame:
    """Compute the ``score`` of each ``item`` that shares a basket, with relative error bounded by ``tolerance``.

    Memberships are materialized once, bucketed by basket. An iteration shuffles them only if there are more than
    ``broadcast_items`` items, or for baskets larger than ``pooled_items``. Neither setting changes the scores.
    """
    members = baskets.members().where(F.col("size") > 1)
    with temporary_folder(members.sparkSession, "passes") as temp_dir:
        return materialize(
            _iterate_until_converged(
                members, damping, tolerance, broadcast_items, pooled_items, temp_dir
            ),
            "page-ranks",
        )


def _iterate_until_converged(
    members: DataFrame,
    damping: float,
    tolerance: float,
    broadcast_items: int,
    pooled_items: int,
    temp_dir: str,
) -> DataFrame:
    """Run conjugate gradient until the scores converge, materializing each iteration in ``temp_dir``.

    Between iterations, ``residual`` is what one PageRank step would add to a score, ``direction`` is the last
    search direction, and ``effect`` is the decrease in the residual per unit step in that direction.
    """
    weights = members.groupBy("item").agg(
        F.sum(F.col("size") - 1).alias("weight"), F.max("size").alias("largest")
    )
    weights = materialize(
        weights.withColumn("node", F.monotonically_increasing_id()), "weights", temp_dir
    )
    item_count, total_weight, max_basket_size = weights.agg(
        F.count("*"), F.sum("weight"), F.max("largest")
    ).first()
    if not item_count:
        return weights.select("item", F.lit(0.0).alias("score"))

    join_fn = _broadcast_join if item_count <= broadcast_items else skew_join
    members = lookup_join(members, weights.select("item", "node"), ["item"]).drop(
        "item"
    )
    is_small = F.col("size") <= pooled_items
    small_baskets = materialize_bucketed(
        members.where(is_small).drop("size"), "basket", temp_dir
    )
    large_baskets = (
        materialize(members.where(~is_small).drop("size"), "large", temp_dir)
        if max_basket_size > pooled_items
        else None
    )

    weight, score, residual, direction, effect = map(
        F.col, ("weight", "score", "residual", "direction", "effect")
    )
    restart_prob = (1 - damping) / item_count
    propagated = damping * F.col("received")
    state = weights.withColumns(
        {"score": weight / total_weight, "direction": F.lit(0.0), "effect": F.lit(0.0)}
    )
    state = state.withColumn("residual", restart_prob - (1 - damping) * score)
    previous_norm, step_size = math.inf, 1.0
    while True:
        state = materialize(
            _propagate_residuals(small_baskets, large_baskets, state, join_fn),
            "state",
            temp_dir,
        )
        norm, curvature, error = state.agg(
            F.sum(residual * residual / weight),
            F.sum(residual * (residual - propagated) / weight),
            _error_bound(score + residual, propagated, restart_prob, damping),
        ).first()
        if error <= tolerance / (1 + tolerance):
            return state.select("item", (score + residual).alias("score"))
        momentum = norm / previous_norm
        previous_norm = norm
        step_size = norm / (curvature - momentum * norm / step_size)
        state = state.withColumns(
            {
                "direction": residual + momentum * direction,
                "effect": residual - propagated + momentum * effect,
            }
        )
        state = state.withColumns(
            {
                "score": score + step_size * direction,
                "residual": residual - step_size * effect,
            }
        )


def _broadcast_join(rows: DataFrame, few: DataFrame, keys: list[str]) -> DataFrame:
    return rows.join(F.broadcast(few), keys)


def _propagate_residuals(
    small_baskets: DataFrame,
    large_baskets: DataFrame | None,
    state: DataFrame,
    join_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Distribute each item's residual across its edges and sum the incoming contributions as ``received``."""
    contributions = state.select(
        "node", (F.col("residual") / F.col("weight")).alias("sent")
    )
    with_totals = join_fn(small_baskets, contributions, ["node"]).withColumn(
        "pool", F.sum("sent").over(Window.partitionBy("basket"))
    )
    if large_baskets is not None:
        large_contributions = join_fn(large_baskets, contributions, ["node"])
        basket_totals = large_contributions.groupBy("basket").agg(
            F.sum("sent").alias("pool")
        )
        with_totals = with_totals.unionByName(
            skew_join(large_contributions, basket_totals, ["basket"])
        )
    incoming = with_totals.groupBy("node").agg(
        F.sum(F.col("pool") - F.col("sent")).alias("received")
    )
    return incoming.join(state.drop("received"), "node")


def _error_bound(
    score: Column, residual: Column, restart_prob: float, damping: float
) -> Column:
    """Return an aggregate expression that bounds the relative error of all scores, given their residuals.

    Further steps would propagate a residual exactly as they do the restart probability, which gives one bound.
    Each step also averages and damps the weight-normalized residuals, which gives another.
    """
    weight = F.col("weight")
    weighted_bound = F.try_divide(
        F.max(F.abs(residual) / weight) / (1 - damping), F.min(F.abs(score) / weight)
    )
    return F.least(F.max(F.abs(residual)) / restart_prob, weighted_bound)

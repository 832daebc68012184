"""Max-min fair allocation of a limited supply, in whole units."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.numbers import null_to_zero, integer_divide
from shelftrace.operators.joins import lookup_join
from shelftrace.operators.running import with_running_totals
from shelftrace.runtime import materialize


def allocate_round_robin(
    claims: DataFrame,
    supplies: DataFrame,
    *,
    on: Sequence[str],
    order: Sequence[str],
    claim: str,
    supply: str
) -> DataFrame:
    """Add `allotted`, the units each claim receives when its key's supply is allocated round-robin in `order`.

    This is equivalent to filling all claims up to a common level, then giving one remaining unit each to the
    first unmet claims. The level is computed from claim counts per quantity, so the claims of a hot key
    are never shuffled to a single task. Claims must be positive, and `supplies` must have one row per key.
    """
    claims = materialize(claims)
    requested = F.col(claim)
    available = null_to_zero(supply)
    claim_window = Window.partitionBy(*on).orderBy(claim)
    preceding_window = claim_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = claim_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    # For each claim quantity, compute the supply and claim count remaining after all smaller claims are filled.
    remaining_supply = available - null_to_zero(
        F.sum(requested * F.col("_claims")).over(preceding_window)
    )
    remaining_claims = F.sum("_claims").over(full_window) - null_to_zero(
        F.sum("_claims").over(preceding_window)
    )
    fill_level = F.col("_level")
    fill_levels = (
        claims.groupBy(*on, claim)
        .agg(F.count("*").alias("_claims"))
        .join(supplies, list(on), "left")
        .withColumns(
            {
                "_level": integer_divide(remaining_supply, remaining_claims),
                "_spare": remaining_supply % remaining_claims,
                "_smaller_size": null_to_zero(F.lag(claim).over(claim_window)),
            }
        )
        .filter((F.col("_smaller_size") <= fill_level) & (fill_level < requested))
        .select(*on, "_level", "_spare")
    )

    # A null fill level means the key has enough supply for all its claims.
    is_unmet = requested > fill_level
    ranked = with_running_totals(
        lookup_join(claims, fill_levels, on, "left"),
        on,
        order,
        _place=is_unmet.cast("int"),
    )
    extra_unit = (F.col("_place") <= F.col("_spare")).cast("long")
    return ranked.select(
        *claims.columns,
        F.when(is_unmet, fill_level + extra_unit).otherwise(requested).alias("allotted")
    )

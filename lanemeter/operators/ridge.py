"""Ridge regression on two categorical factors, either of which may have billions of levels.

Given the effects, each nuisance offset is a shrunken mean, so the offsets are eliminated in closed
form. The remaining system for the effects is solved by conjugate gradients with a Jacobi (diagonal)
preconditioner. The observed cells are checkpointed once, and each iteration runs two map-side
aggregations over them: by nuisance level, and then by factor level.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, zeroifnull

from lanemeter.operators.frames import union_all
from lanemeter.operators.joins import broadcast_if_small, join_totals
from lanemeter.session import checkpointed

_MAX_STEPS = 2_000
_SOLVER_STATE_COLUMNS = (
    "observations",
    "diagonal",
    "fitted",
    "residual",
    "direction",
    "product",
)


def fit_two_way_effects(
    df: DataFrame,
    keys: Sequence[str],
    nuisance: str,
    factor: str,
    target: str,
    tolerance: float = 1e-11,
) -> DataFrame:
    """Fit `target = mean + offset[nuisance] + effect[factor]` per group, with an L2 penalty of 1.

    Returns `observations` and `fitted` (group mean plus effect) for each level of `factor`. The fit
    has converged when no preconditioned residual exceeds `tolerance` in absolute value.
    """
    offset_keys = [*keys, nuisance]
    effect_keys = [*keys, factor]
    cells = checkpointed(_centred_cells(df, keys, nuisance, factor, target))
    weight, share = col("weight"), col("share")
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    diagonal = col("diagonal")
    effects = checkpointed(
        cells.groupBy(*effect_keys)
        .agg(
            F.sum(weight).alias("observations"),
            (1 + F.sum(weight * (1 - share))).alias("diagonal"),
            F.max("mean").alias("fitted"),
            F.sum("unexplained").alias("residual"),
        )
        .withColumn("direction", residual / diagonal)
    )
    effect_count = effects.count()
    offset_count = cells.select(*offset_keys).distinct().count()

    for _ in range(_MAX_STEPS):
        directions = broadcast_if_small(
            effects.select(*effect_keys, "direction"), effect_count
        )
        offsets = cells.join(directions, effect_keys).groupBy(*offset_keys)
        offsets = offsets.agg(F.sum(share * direction).alias("offset"))
        offset_terms = cells.join(
            broadcast_if_small(offsets, offset_count), offset_keys
        ).select(*effect_keys, (-weight * col("offset")).alias("product"))
        effect_terms = effects.withColumn(
            "product", (col("observations") + 1) * direction
        )
        grouped = union_all([effect_terms, offset_terms]).groupBy(*effect_keys)
        effects = checkpointed(
            grouped.agg(*(F.sum(name).alias(name) for name in _SOLVER_STATE_COLUMNS))
        )
        max_residual, rho, curvature, cross_term, quadratic_term = effects.agg(
            zeroifnull(F.max(F.abs(residual) / diagonal)),
            F.sum(residual * residual / diagonal),
            F.sum(direction * product),
            F.sum(residual * product / diagonal),
            F.sum(product * product / diagonal),
        ).first()
        if max_residual <= tolerance:
            return effects.select(*effect_keys, "observations", "fitted")

        alpha = rho / curvature
        beta = (rho - 2 * alpha * cross_term + alpha**2 * quadratic_term) / rho
        next_residual = residual - alpha * product
        effects = effects.withColumns(
            {
                "fitted": col("fitted") + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal + beta * direction,
            }
        )
    raise ArithmeticError(f"The ridge fit has not converged after {_MAX_STEPS} steps.")


def _centred_cells(
    df: DataFrame, keys: Sequence[str], nuisance: str, factor: str, target: str
) -> DataFrame:
    """Compute each cell's row count (`weight`), offset `share` and residual (`unexplained`)."""
    cells = checkpointed(
        df.groupBy(*keys, nuisance, factor).agg(
            count("*").alias("weight"), F.sum(target).alias("total")
        )
    )
    weight = col("weight")
    means = cells.groupBy(*keys).agg((F.sum("total") / F.sum(weight)).alias("mean"))
    offsets = cells.groupBy(*keys, nuisance).agg(
        F.sum(weight).alias("n"), F.sum("total").alias("t")
    )
    joined = join_totals(join_totals(cells, means, keys), offsets, [*keys, nuisance])
    return joined.selectExpr(
        *cells.drop("total").columns,
        "mean",
        "weight / (n + 1) AS share",
        "total - weight * (mean + (t - n * mean) / (n + 1)) AS unexplained",
    )

"""Ridge logistic regression on categorical factors, using Newton's method with a block Hessian.

MLlib's logistic regression cannot penalize the intercept. One coefficient per level also makes the
problem ill-conditioned, which slows gradient methods but not Newton's method. The nearly flat
directions involve the most frequent levels, so those form one block that is solved jointly. The
other levels are rare enough for the penalty to dominate, and use a diagonal approximation. Cells,
levels and coefficients stay distributed; only the fixed-size joint block is collected to the driver.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from appvitals.functions.constants import complex_literal
from appvitals.functions.metrics import sum_counters
from appvitals.operators.lineage import as_scratch_table
from appvitals.operators.slices import explode_slices

JOINT_LEVELS = 1000

_MAX_PASSES = 200
_STEP_TOLERANCE = 1e-8


class _NewtonStep(NamedTuple):
    """The penalized loss, the model with each level's `step`, and the largest absolute step."""

    loss: float
    model: DataFrame
    longest: float


def ridge_logit(
    cells: DataFrame,
    factors: Sequence[str],
    penalty: float,
    joint_levels: int = JOINT_LEVELS,
) -> DataFrame:
    """Fit a ridge logistic regression to cells with `successes`, `trials` and factor columns.

    Minimizes the log loss per trial plus `penalty` times the sum of all squared coefficients.
    Returns `factor`, `level`, the level's total `trials` and its `coefficient`. Null levels get no
    coefficient; the intercept is the factor 'intercept' with the level 'all'. `joint_levels`
    affects the number of iterations, but not the solution.
    """
    level_exprs = {"intercept": F.lit("all")} | {
        name: F.col(name).cast("string") for name in factors
    }
    terms = explode_slices(
        [{"factor": F.lit(name), "level": expr} for name, expr in level_exprs.items()]
    )
    indexed_cells = cells.withColumn("cell", F.monotonically_increasing_id())
    design = as_scratch_table(
        indexed_cells.select("cell", "successes", "trials", terms).dropna()
    )
    levels = design.groupBy("factor", "level").agg(*sum_counters("trials"))
    top_levels = (
        levels.orderBy(F.desc("trials"), "factor", "level")
        .limit(joint_levels)
        .toArrow()
    )
    model = levels.withColumn("coefficient", F.lit(0.0))
    if len(top_levels) == 0:
        return model
    block_indices = top_levels.drop_columns("trials").append_column(
        "place", [np.arange(len(top_levels))]
    )
    model = model.join(
        cells.sparkSession.createDataFrame(block_indices), ["factor", "level"], "left"
    )
    total_trials = top_levels["trials"][0].as_py()

    current = _compute_newton_step(design, model, total_trials, penalty)
    step_size = 1.0
    for _ in range(_MAX_PASSES):
        new_coefficient = F.col("coefficient") + step_size * F.col("step")
        model = current.model.withColumn("coefficient", new_coefficient).select(
            *model.columns
        )
        if current.longest * step_size < _STEP_TOLERANCE:
            return model.drop("place")
        candidate = _compute_newton_step(design, model, total_trials, penalty)
        if candidate.loss <= current.loss + 1e-14:
            current, step_size = candidate, 1.0
        else:
            step_size /= 2
    raise ArithmeticError("the logistic regression did not converge")


def _compute_newton_step(
    design: DataFrame, model: DataFrame, total_trials: int, penalty: float
) -> _NewtonStep:
    derivatives = as_scratch_table(_derivatives(design, model, total_trials))
    neg_gradient = -(F.col("slope") + 2 * penalty * F.col("coefficient"))
    diagonal_step = neg_gradient / (F.col("curvature") + 2 * penalty)
    in_block = F.col("place").isNotNull()
    loss, max_diagonal_step, block = derivatives.agg(
        F.sum(F.col("loss") + penalty * F.col("coefficient") ** 2),
        F.max(F.when(in_block, 0.0).otherwise(F.abs(diagonal_step))),
        F.sort_array(
            F.collect_list(
                F.when(in_block, F.struct("place", neg_gradient, "others", "shared"))
            )
        ),
    ).first()
    hessian = 2 * penalty * np.eye(len(block))
    for row_index, _, col_indices, entries in block:
        hessian[row_index, col_indices] += entries
    block_steps = np.linalg.solve(hessian, [row[1] for row in block])
    step = F.coalesce(
        complex_literal(block_steps.tolist(), "array<double>")[F.col("place")],
        diagonal_step,
    )
    return _NewtonStep(
        loss,
        derivatives.withColumn("step", step),
        max(max_diagonal_step, np.abs(block_steps).max()),
    )


def _derivatives(design: DataFrame, model: DataFrame, total_trials: int) -> DataFrame:
    """Add each level's `loss` contribution, gradient (`slope`) and Hessian diagonal (`curvature`).

    Levels in the joint block also get their sparse Hessian row within that block, with the column
    indices in `others` and the values in `shared`.
    """
    eta = F.col("eta")
    trials = F.col("trials")
    successes = F.col("successes")
    probability = 1 / (1 + F.exp(-eta))
    softplus = F.greatest(eta, F.lit(0.0)) + F.log1p(F.exp(-F.abs(eta)))
    contributions = {
        "loss": (trials * softplus - successes * eta) / F.size("terms"),
        "slope": trials * probability - successes,
        "curvature": trials * probability * (1 - probability),
    }
    block_indices = F.when(
        F.col("term.place").isNotNull(), F.array_compact("terms.place")
    )
    is_diagonal = F.col("term.place").eqNullSafe(F.col("other"))
    terms = model.select("factor", "level", F.struct("*").alias("term"))
    return (
        design.join(terms, ["factor", "level"])
        .groupBy("cell", "successes", "trials")
        .agg(
            F.sum("term.coefficient").alias("eta"),
            F.collect_list("term").alias("terms"),
        )
        .withColumns(
            {name: expr / total_trials for name, expr in contributions.items()}
        )
        .withColumn("term", F.explode("terms"))
        .withColumn("other", F.explode_outer(block_indices))
        .groupBy("term", "other")
        .agg(*sum_counters(*contributions))
        .groupBy("term")
        .agg(
            *[
                F.sum(F.when(is_diagonal, F.col(name))).alias(name)
                for name in contributions
            ],
            F.collect_list(F.struct("other", "curvature")).alias("pairs"),
        )
        .selectExpr(
            "term.*",
            *contributions,
            "pairs.other AS others",
            "pairs.curvature AS shared",
        )
    )

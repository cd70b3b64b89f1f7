"""Estimating each agent's pace, controlling for issue type.

Log duration is modelled as mean + agent effect + issue effect, with a ridge penalty on all effects.
Given the issue effects, each agent's effect is a shrunken mean. What remains is a linear system in
the issue effects, solved by preconditioned conjugate gradients. Unlike alternating least squares,
this converges quickly even when agents specialise. Issue types are free text with unbounded
cardinality, so every vector is stored as a DataFrame.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions.measures import to_minutes
from deskpulse.operators.joins import join_null_safe, join_dimension
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics

_CELL_KEYS = ["agent_id", "issue_type"]

# Below this residual per interaction, floating-point error masks any further progress.
_PRECISION = 1e-12


def fit_pace_factors(
    facts: DataFrame, penalty: float = 10.0, tolerance: float = 5e-4
) -> DataFrame:
    """Estimate each agent's duration multiplier relative to the typical duration for the same issue types.

    The inverse of the system matrix is non-negative. Once every residual is within `tolerance` times its
    row sum, every effect is therefore within `tolerance` of the optimum, regardless of data size.
    """
    if penalty <= 0:
        raise ValueError("penalty must be positive")
    scratch_path = new_scratch_path(facts.sparkSession, "pace")
    cells_df, metrics = write_with_metrics(
        facts.filter("duration_seconds > 0")
        .groupBy(_CELL_KEYS)
        .agg(
            F.count("*").alias("n"),
            F.avg(F.log(to_minutes(F.col("duration_seconds")))).alias("log_minutes"),
        ),
        f"{scratch_path}/cells",
        mean=F.zeroifnull(_weighted_sum(F.col("log_minutes")) / F.sum("n")),
    )
    cells_df = cells_df.withColumn("excess", F.col("log_minutes") - metrics["mean"])
    issue_effects_df = _solve_issue_effects(cells_df, penalty, tolerance, scratch_path)
    agent_effect = _shrunken_mean(F.col("excess") - F.col("effect"), penalty)
    return (
        join_dimension(cells_df, issue_effects_df, ["issue_type"], _CELL_KEYS)
        .groupBy("agent_id")
        .agg(
            F.sum("n").alias("timed_interactions"),
            F.exp(agent_effect).alias("pace_factor"),
        )
    )


def _solve_issue_effects(
    cells_df: DataFrame, penalty: float, tolerance: float, scratch_path: str
) -> DataFrame:
    """Run conjugate gradients. One job per iteration computes the matrix-vector product and all inner products."""
    diagonal, residual, direction, matvec = map(
        F.col, ("diagonal", "residual", "direction", "image")
    )
    unconverged_count = F.count_if(
        F.abs(residual) > tolerance * F.col("row_sum") + _PRECISION * diagonal
    )
    state_df, metrics = write_with_metrics(
        _init_solver_state(cells_df, penalty),
        f"{scratch_path}/start",
        unsettled=unconverged_count,
    )
    state_df = state_df.withColumn("direction", residual / diagonal)

    for iteration in count():
        if not metrics["unsettled"]:
            return state_df.select("issue_type", "effect")
        state_df, metrics = write_with_metrics(
            _with_matvec_product(state_df, cells_df, penalty),
            f"{scratch_path}/step-{iteration % 2}",
            unsettled=unconverged_count,
            error=F.sum(residual * residual / diagonal),
            curvature=F.sum(direction * matvec),
            overlap=F.sum(residual * matvec / diagonal),
            image_size=F.sum(matvec * matvec / diagonal),
        )
        if metrics["unsettled"]:
            step_size = metrics["error"] / metrics["curvature"]
            next_error = (
                metrics["error"]
                - 2 * step_size * metrics["overlap"]
                + step_size**2 * metrics["image_size"]
            )
            next_residual = residual - step_size * matvec
            updates = {
                "effect": F.col("effect") + step_size * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + max(next_error, 0) / metrics["error"] * direction,
            }
            state_df = state_df.withColumns(updates).drop("image")


def _init_solver_state(cells_df: DataFrame, penalty: float) -> DataFrame:
    """Return one row per issue type, with an initial effect of 0 and the residual after removing agent effects."""
    agent_effects_df = cells_df.groupBy("agent_id").agg(
        _shrunken_mean(F.col("excess"), penalty).alias("absorbed"),
        (penalty / (F.sum("n") + penalty)).alias("shrinkage"),
    )
    return (
        join_dimension(cells_df, agent_effects_df, ["agent_id"], _CELL_KEYS)
        .groupBy("issue_type")
        .agg(
            (F.sum("n") + penalty).alias("diagonal"),
            (_weighted_sum(F.col("shrinkage")) + penalty).alias("row_sum"),
            F.lit(0.0).alias("effect"),
            _weighted_sum(F.col("excess") - F.col("absorbed")).alias("residual"),
        )
    )


def _with_matvec_product(
    state_df: DataFrame, cells_df: DataFrame, penalty: float
) -> DataFrame:
    """Add `image`, the system matrix times `direction`: the diagonal term minus the part absorbed by agent effects."""
    cell_directions_df = join_dimension(
        cells_df, state_df.select("issue_type", "direction"), ["issue_type"], _CELL_KEYS
    )
    agent_effects_df = cell_directions_df.groupBy("agent_id").agg(
        _shrunken_mean(F.col("direction"), penalty).alias("absorbed")
    )
    absorbed_df = (
        join_dimension(
            cells_df,
            agent_effects_df,
            ["agent_id"],
            _CELL_KEYS,
            no_larger_than=cells_df.select("agent_id", "excess"),
        )
        .groupBy("issue_type")
        .agg(_weighted_sum(F.col("absorbed")).alias("absorbed"))
    )
    matvec = F.col("diagonal") * F.col("direction") - F.col("absorbed")
    return join_null_safe(absorbed_df, state_df, ["issue_type"], "inner").select(
        *state_df.columns, matvec.alias("image")
    )


def _weighted_sum(value: Column) -> Column:
    return F.sum(F.col("n") * value)


def _shrunken_mean(value: Column, penalty: float) -> Column:
    return _weighted_sum(value) / (F.sum("n") + penalty)


def agent_adjusted_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's pace factor, adjusted for issue type. Values above 1 are slower than typical."""
    return fit_pace_factors(Dataset(spark, data_dir).facts(up_to="issue_type"))

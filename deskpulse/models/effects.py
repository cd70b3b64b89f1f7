"""An additive model for high-cardinality categorical factors.

A prediction is the global mean adjusted by one effect per factor. Effects are stored in tables and
applied with joins, so millions of agents or customers don't require a coefficient vector on one machine.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deskpulse.operators.joins import join_dimension
from deskpulse.sources.tables import write_table
from deskpulse.sources.workspace import new_scratch_path, write_with_metrics

# Clip log-odds to keep probabilities strictly between 0 and 1.
_MAX_LOG_ODDS = 15.0


@dataclass(frozen=True)
class LinkFunction:
    """A link function, its inverse, and the prior mean to predict when there is no training data."""

    to_score: Callable[[Column], Column]
    from_score: Callable[[Column], Column]
    neutral: float


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (
        1
        + F.exp(
            -F.greatest(F.lit(-_MAX_LOG_ODDS), F.least(log_odds, F.lit(_MAX_LOG_ODDS)))
        )
    )


LINEAR = LinkFunction(
    to_score=lambda value: value, from_score=lambda score: score, neutral=0.0
)
LOG_ODDS = LinkFunction(
    to_score=lambda p: F.log(p / (1 - p)), from_score=_sigmoid, neutral=0.5
)


@dataclass(frozen=True)
class EffectsModel:
    scale: LinkFunction
    mean: float
    effects: Mapping[str, DataFrame]

    def predict(
        self, df: DataFrame, row_id: Sequence[str] = ("interaction_id",)
    ) -> DataFrame:
        """Add a `prediction` column. Null is treated as its own level, and unseen levels have zero effect."""
        scored_df = df.withColumn("prediction", self.scale.to_score(F.lit(self.mean)))
        updated_score = F.col("prediction") + F.zeroifnull("effect")
        for factor, effects_df in self.effects.items():
            scored_df = join_dimension(
                scored_df, effects_df, [factor], row_id, keys_as_in=df
            )
            scored_df = scored_df.withColumn("prediction", updated_score).drop("effect")
        return scored_df.withColumn(
            "prediction", self.scale.from_score(F.col("prediction"))
        )


def fit_effects(
    train_df: DataFrame,
    target: Column,
    shrinkage: Mapping[str, float],
    link: LinkFunction,
) -> EffectsModel:
    """Fit the factors in `shrinkage` sequentially, each on the residuals of the previous ones.

    A level's effect is its observed minus its predicted mean, on the link scale. The observed mean is smoothed
    with `shrinkage[factor]` pseudo-observations at the predicted mean, which shrinks rare levels towards 0.
    """
    factors = list(shrinkage)
    scratch_path = new_scratch_path(train_df.sparkSession, "effects")
    cells_df, metrics = write_with_metrics(
        train_df.groupBy(factors).agg(
            F.count("*").alias("n"), F.sum(target.cast("double")).alias("total")
        ),
        f"{scratch_path}/cells",
        mean=(F.zeroifnull(F.sum("total")) + link.neutral)
        / (F.zeroifnull(F.sum("n")) + 1),
    )
    model = EffectsModel(link, metrics["mean"], {})
    for factor, pseudo_count in shrinkage.items():
        predicted = F.sum(F.col("n") * F.col("prediction")) / F.sum("n")
        observed = (F.sum("total") + pseudo_count * predicted) / (
            F.sum("n") + pseudo_count
        )
        effect = link.to_score(observed) - link.to_score(predicted)
        effects_df = (
            model.predict(cells_df, row_id=factors)
            .groupBy(factor)
            .agg(effect.alias("effect"))
        )
        model = replace(
            model,
            effects={
                **model.effects,
                factor: write_table(effects_df, f"{scratch_path}/{factor}"),
            },
        )
    return model

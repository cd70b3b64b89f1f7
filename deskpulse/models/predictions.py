"""Predicting interaction resolution, duration and repeat contacts.

Every model is trained on interactions before a cut-off date and scores later ones.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.dataset import Dataset
from deskpulse.functions import utc
from deskpulse.functions.labels import normalise_label
from deskpulse.functions.measures import to_minutes
from deskpulse.models.effects import LINEAR, LOG_ODDS, fit_effects
from deskpulse.operators.enrichment import with_hire_date
from deskpulse.plans.customers.journeys import FOLLOW_UP_SECONDS, build_journey_timeline
from deskpulse.sources.workspace import materialize

FIRST_SCORED_DAY = date(2024, 3, 11)

# Factors in fitting order, each with its shrinkage: the sample size at which a level's data and prior weigh equally.
# A binary label carries less information than a duration, so the classifiers need stronger shrinkage.
_RESOLUTION_FACTORS = {"issue": 10, "agent_id": 20, "tenure": 50}
_DURATION_FACTORS = {"issue": 2, "agent_id": 4, "tenure": 20}
_RETURN_FACTORS = {"outcome": 10, "customer_id": 20, "issue_type": 10}


def resolution_chances(
    facts: DataFrame, agents: DataFrame, score_from: date
) -> DataFrame:
    """Predict the resolution `probability` of each interaction from `score_from` on, using features known at its start."""
    train_df, scoring_df = _split_by_date(
        _build_examples(facts, agents, "resolved"), score_from
    )
    model = fit_effects(train_df, F.col("resolved"), _RESOLUTION_FACTORS, LOG_ODDS)
    return model.predict(scoring_df).select(
        "interaction_id", "resolved", F.col("prediction").alias("probability")
    )


def expected_durations(
    facts: DataFrame, agents: DataFrame, score_from: date
) -> DataFrame:
    """Predict the typical duration of each interaction from `score_from` on, using features known at its start.

    The model is fitted on log duration, so only positive durations are included.
    """
    timed_df = facts.filter("duration_seconds > 0").withColumn(
        "interaction_duration", to_minutes(F.col("duration_seconds"))
    )
    train_df, scoring_df = _split_by_date(
        _build_examples(timed_df, agents, "interaction_duration"), score_from
    )
    model = fit_effects(
        train_df, F.log("interaction_duration"), _DURATION_FACTORS, LINEAR
    )
    return model.predict(scoring_df).select(
        "interaction_id",
        "interaction_duration",
        F.exp("prediction").alias("predicted_minutes"),
    )


def predict_return_probabilities(
    interactions: DataFrame, score_from: date, scoring_days: int = 14
) -> DataFrame:
    """Predict the `probability` of a repeat contact within a week for each finished interaction in the scoring window.

    Training ends a week before `score_from`, so every training label is final by then and none leaks future data.
    """
    # The outcome may be a long note. It is only used as a category, so a hash is enough.
    contacts_df = interactions.withColumn(
        "outcome", F.xxhash64(normalise_label("resolution"))
    )
    has_repeat_contact = utc.is_within_seconds(
        "start_time", "next_start", FOLLOW_UP_SECONDS
    ).alias("came_back")
    timeline_df = (
        build_journey_timeline(contacts_df).with_next("next_start", "start_time").rows
    )
    examples_df = materialize(
        timeline_df.select(
            "interaction_id", "start_time", *_RETURN_FACTORS, has_repeat_contact
        ),
        "examples",
    )

    train_df, _ = _split_by_date(
        examples_df, score_from - timedelta(seconds=FOLLOW_UP_SECONDS)
    )
    _, holdout_df = _split_by_date(examples_df, score_from)
    scoring_df, _ = _split_by_date(holdout_df, score_from + timedelta(scoring_days))
    model = fit_effects(train_df, F.col("came_back"), _RETURN_FACTORS, LOG_ODDS)
    return model.predict(scoring_df).select(
        "interaction_id", "came_back", F.col("prediction").alias("probability")
    )


def _build_examples(facts: DataFrame, agents: DataFrame, label_col: str) -> DataFrame:
    """Select `label_col` and the features known at interaction start. Tenure buckets double in width, from two weeks."""
    tenure_fortnights = (F.unix_seconds("start_time") - F.unix_seconds("hire_date")) / (
        2 * utc.WEEK
    )
    examples_df = with_hire_date(facts.dropna(subset="start_time"), agents).select(
        "interaction_id",
        "start_time",
        "agent_id",
        normalise_label("issue_type").alias("issue"),
        F.when(tenure_fortnights >= 0, F.floor(F.log2(1 + tenure_fortnights))).alias(
            "tenure"
        ),
        label_col,
    )
    return materialize(examples_df, "examples")


def _split_by_date(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    is_before = F.col("start_time") < utc.midnight(cutoff)
    return df.filter(is_before), df.filter(~is_before)


def predict_resolution(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the probability that each interaction is resolved, to support routing."""
    dataset = Dataset(spark, data_dir)
    return resolution_chances(dataset.facts(), dataset.agents(), score_from)


def predict_duration(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the duration of each interaction, to estimate waiting times."""
    dataset = Dataset(spark, data_dir)
    return expected_durations(
        dataset.facts(up_to="issue_type"), dataset.agents(), score_from
    )


def predict_repeat_contact(
    spark: SparkSession, data_dir: str, score_from: date = FIRST_SCORED_DAY
) -> DataFrame:
    """Predict the probability of a repeat contact within a week, so that teams can follow up proactively."""
    return predict_return_probabilities(
        Dataset(spark, data_dir).interactions(), score_from
    )

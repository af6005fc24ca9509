"""Model-based reports: outcome code suggestions, forecasts, predictions and anomaly detection."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from callfloor.operators.models import (
    contact_chance,
    forecast,
    outcome_codes,
    proxy_punching,
    unusual_shifts,
)
from callfloor.plans.dataset import Dataset
from callfloor.sources.reports import csv_writer, new_run_id
from callfloor.sources.scratch import materialize, create_scratch_dir
from callfloor.vocabulary import SUPPORT

TRAINING_PERIOD = (date(2025, 3, 17), date(2025, 3, 30))


def learn_outcome_codes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Suggest an outcome code for each unmapped note and write the suggestions to CSV for manual approval."""
    dataset = Dataset(spark, data_dir)
    suggestions_df = materialize(
        outcome_codes.suggest_outcome_codes(
            dataset.with_outcomes(dataset["call_log"]), dataset.outcomes
        )
    )
    output_dir = output or create_scratch_dir(spark, "suggestions")
    csv_writer(suggestions_df.orderBy(suggestions_df.call_rows.desc(), "note")).save(
        f"{output_dir}/{new_run_id()}"
    )
    return suggestions_df


def forecast_inbound_volume(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = TRAINING_PERIOD
) -> DataFrame:
    """Forecast support calls per site and hour for the week after the training period, for roster planning."""
    return forecast.forecast_support_calls(
        Dataset(spark, data_dir).kept_calls_with(project=SUPPORT), *period
    )


def predict_contact_chance(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = TRAINING_PERIOD
) -> DataFrame:
    """Predict the probability that each outbound attempt after ``period`` connects.

    The model is trained on all attempts through the end of the period, regardless of its start date.
    """
    attempts_df = Dataset(spark, data_dir).attempts
    return contact_chance.predict_contact_chance(
        attempts_df, from_day=period[1] + timedelta(days=1)
    )


def detect_unusual_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each worked shift against its project's baseline and report the most anomalous feature."""
    return unusual_shifts.score_shifts(Dataset(spark, data_dir).shift_facts)


def detect_proxy_punching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find employee pairs who often clock in or out together and flag suspected proxy punching."""
    dataset = Dataset(spark, data_dir)
    activity_df = proxy_punching.get_phone_activity(
        dataset["agent_states"], dataset.agents
    )
    return proxy_punching.detect_proxy_punching(dataset["site_punches"], activity_df)

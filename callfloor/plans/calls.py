"""Call reports: production, outcomes, reconciliation, customers and transfers."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from callfloor.operators.calls import (
    customers,
    deliveries,
    estimates,
    metrics,
    notes,
    transfers,
)
from callfloor.plans.dataset import Dataset
from callfloor.vocabulary import SALES, SUPPORT

REPORTING_PERIOD = (date(2025, 3, 17), date(2025, 4, 6))


def daily_output_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, contacts, sales, talk time and handle time by shift date and project."""
    data = Dataset(spark, data_dir)
    return metrics.daily_output(
        data.with_outcomes(data.with_shift_dates(data.kept_calls))
    )


def call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls per project in total and by day, hour and agent, excluding duplicates and transfer legs."""
    return metrics.call_volume(Dataset(spark, data_dir).kept_calls)


def answer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade the support call answer rate per site and call date."""
    rates = metrics.answer_rate(
        Dataset(spark, data_dir).kept_calls_with(project=SUPPORT),
        ["site_id", "call_date"],
    )
    return rates.filter("call_date IS NOT NULL")


def close_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade each sales agent's close rate (sales as a percentage of contacts)."""
    data = Dataset(spark, data_dir)
    return metrics.close_rate(
        data.with_outcomes(data.kept_calls_with(project=SALES)), ["agent_code"]
    )


def average_handle_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and grade the average handle time per agent and per project."""
    return metrics.average_handle_time(Dataset(spark, data_dir).kept_calls)


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of raw records by level-2 outcome, including unmapped record counts."""
    data = Dataset(spark, data_dir)
    return notes.outcome_distribution(data.with_outcomes(data["call_log"]))


def note_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank distinct raw agent notes by frequency."""
    return notes.note_frequencies(Dataset(spark, data_dir)["call_log"])


def reconcile_switchboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile clean call counts with switchboard totals, reporting discrepancies on either side."""
    data = Dataset(spark, data_dir)
    return metrics.reconcile_switchboard(data.kept_calls, data["switchboard_totals"])


def check_reporting_period(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORTING_PERIOD
) -> DataFrame:
    """Return calls outside the reporting period, which extends to the end of its last overnight shift."""
    data = Dataset(spark, data_dir)
    out_of_period = metrics.calls_outside_period(
        data.with_shift_dates(data.kept_calls), *period
    )
    return out_of_period.select(
        "row_id", "file_date", "started_at", "shift_date", "problem"
    )


def missing_call_files(
    spark: SparkSession, data_dir: str, period: tuple[date, date] = REPORTING_PERIOD
) -> DataFrame:
    """List each site's missing daily files with the call counts reported by the switchboard."""
    data = Dataset(spark, data_dir)
    return deliveries.missing_files(
        data["call_log"], data["switchboard_totals"], *period
    )


def late_call_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the call dates whose totals changed because of late-arriving records."""
    return deliveries.late_deliveries(Dataset(spark, data_dir).kept_calls)


def do_not_call_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List customers with a do-not-call request and count the outbound calls made to them afterwards."""
    data = Dataset(spark, data_dir)
    return customers.do_not_call_breaches(data.with_outcomes(data.attempts))


def callback_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each scheduled callback to the next outbound call to that customer, with its delay and outcome."""
    data = Dataset(spark, data_dir)
    return customers.callback_follow_ups(data.with_outcomes(data.attempts))


def check_transfer_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each transfer leg references an existing parent call with a transfer note."""
    return transfers.check_transfer_parents(Dataset(spark, data_dir)["call_log"])


def transfer_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each transfer leg to its root call, flagging orphaned and cyclic chains."""
    return transfers.transfer_chains(Dataset(spark, data_dir)["call_log"])


def approx_customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each project's distinct customer count per day, per week and overall."""
    return estimates.customer_reach(Dataset(spark, data_dir)["call_log"])


def approx_duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail wait, talk and handle times per project and hour, since averages hide skew."""
    return estimates.duration_percentiles(Dataset(spark, data_dir).kept_calls)


def approx_frequent_unmapped_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent unmapped notes as candidates for the next version of the outcome map."""
    data = Dataset(spark, data_dir)
    return notes.frequent_unmapped_notes(data.with_outcomes(data["call_log"]))

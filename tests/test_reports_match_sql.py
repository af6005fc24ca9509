"""Check that every report with a SQL equivalent returns the same rows as that query, on sample and messy tables."""

import pytest

from callfloor.plans import (
    agents_sql,
    attendance_sql,
    calls_sql,
    cleaning_sql,
    live_sql,
    privacy_sql,
    workforce_sql,
)
from callfloor.plans.catalog import REPORTS
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    data_dir,
    disable_broadcast_joins,
    run_reports,
)

SQL_STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (
        cleaning_sql,
        calls_sql,
        privacy_sql,
        attendance_sql,
        agents_sql,
        workforce_sql,
    )
    for name in REPORTS
    if hasattr(module, name.upper())
} | {
    "stream_queue_monitor": live_sql.QUEUE_SLOTS,
    "stream_compliance_alerts": live_sql.COMPLIANCE_ALERTS,
    "stream_transfer_pairs": live_sql.TRANSFER_PAIRS,
    "stream_agent_status": live_sql.AGENT_STATUS,
    "stream_timesheet": live_sql.PUNCHED_SHIFTS,
}
REPORTS_WITH_SQL = {name: REPORTS[name] for name in SQL_STATEMENTS}


@pytest.fixture(scope="module")
def on_sample(spark):
    return run_reports(spark, REPORTS_WITH_SQL, data_dir("sf0.001"))


@pytest.fixture(scope="module")
def on_messy(spark, messy_dir):
    with disable_broadcast_joins(spark):
        return run_reports(spark, REPORTS_WITH_SQL, messy_dir)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_sql_on_sample_tables(on_sample, name):
    assert_same_rows(
        on_sample[name].result(),
        connect_duckdb(data_dir("sf0.001")),
        SQL_STATEMENTS[name],
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_report_matches_sql_on_messy_tables_without_broadcast_joins(
    on_messy, messy_dir, name
):
    assert on_messy[name].result().num_rows > 0
    assert_same_rows(
        on_messy[name].result(), connect_duckdb(messy_dir), SQL_STATEMENTS[name]
    )

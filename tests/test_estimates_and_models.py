"""Test estimates against exact counts, models against held-out data, and detectors against injected anomalies."""

import random
import unicodedata
from datetime import timedelta
from functools import partial

import pytest
from pyspark.sql import functions as F

from callfloor.operators.calls.customers import outbound_attempts
from callfloor.operators.calls.estimates import customer_reach
from callfloor.operators.calls.notes import frequent_unmapped_notes
from callfloor.operators.models.contact_chance import predict_contact_chance
from callfloor.operators.models.forecast import forecast_support_calls
from callfloor.operators.models.proxy_punching import (
    detect_proxy_punching,
    get_phone_activity,
)
from callfloor.operators.models.unusual_shifts import score_shifts
from callfloor.plans.catalog import REPORTS
from callfloor.plans.dataset import Dataset
from callfloor.plans.models_sql import DETECT_PROXY_PUNCHING
from callfloor.plans.dataset_sql import WITH_CALLS, canonicalize_sql
from callfloor.plans.models import TRAINING_PERIOD
from tests.support import (
    assert_same_rows,
    at,
    connect_duckdb,
    data_dir,
    day,
    make_df,
    run_reports,
    values,
    write_tables,
)

REPORT_NAMES = (
    "approx_customer_reach",
    "approx_duration_percentiles",
    "approx_frequent_unmapped_notes",
    "learn_outcome_codes",
    "forecast_inbound_volume",
    "predict_contact_chance",
    "detect_unusual_shifts",
    "detect_proxy_punching",
)


class ReportResults:
    """Report results for one data folder, with a DuckDB connection to its source tables."""

    def __init__(self, spark, folder):
        self.tables = run_reports(
            spark, {name: REPORTS[name] for name in REPORT_NAMES}, folder
        )
        self.connection = connect_duckdb(folder)

    def rows(self, name):
        return self.tables[name].result().to_pylist()

    def exact(self, sql):
        return self.connection.sql(f"{WITH_CALLS} {sql}").fetchall()

    def assert_columns(self, name, columns, sql):
        assert_same_rows(
            self.tables[name].result().select(columns),
            self.connection,
            f"{WITH_CALLS} {sql}",
        )


@pytest.fixture(scope="module")
def sample(spark):
    return ReportResults(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def messy(spark, messy_dir):
    return ReportResults(spark, messy_dir)


@pytest.fixture(params=["sample", "messy"])
def results(request):
    return request.getfixturevalue(request.param)


def test_customer_reach_is_within_five_percent(results):
    exact = results.exact(
        f"""SELECT project, level, bucket, count(*), count(DISTINCT customer) FROM (
            SELECT project, {canonicalize_sql("customer_id")} AS customer, unnest(['day', 'week', 'total']) AS level,
                unnest([file_date::VARCHAR, date_trunc('week', file_date)::DATE::VARCHAR, '']) AS bucket FROM delivered
        ) WHERE customer <> '' GROUP BY ALL"""
    )
    estimated = sorted(
        tuple(row.values()) for row in results.rows("approx_customer_reach")
    )
    assert estimated == [
        (*group, pytest.approx(customers, rel=0.05))
        for *group, customers in sorted(exact)
    ]


def test_customer_reach_above_sketch_size_ignores_order_and_duplicates(spark):
    raw_df = spark.range(200_000).selectExpr(
        "'P' AS project",
        "DATE '2025-03-17' + int(id % 3) AS file_date",
        "string(id) AS customer_id",
    )
    reach, reach_with_duplicates = (
        values(customer_reach(df), "level", "bucket", "customers")
        for df in (raw_df, raw_df.union(raw_df).repartition(7))
    )
    assert reach == reach_with_duplicates
    assert reach[-1][-1] == pytest.approx(200_000, rel=0.05)


def test_percentiles_are_observed_values_within_rank_tolerance(results):
    exact = results.exact("""SELECT project, call_hour, measure, list(seconds) FROM (
            SELECT project, call_hour, unnest(['wait', 'talk', 'handle']) AS measure,
                unnest([wait_s] || IF(aht_eligible, [talk_s, talk_s + hold_s + acw_s], [])) AS seconds FROM clean
        ) WHERE call_hour IS NOT NULL AND seconds IS NOT NULL GROUP BY ALL""")
    estimated = sorted(
        tuple(row.values()) for row in results.rows("approx_duration_percentiles")
    )
    for (*group, durations), row in zip(sorted(exact), estimated, strict=True):
        assert row[:4] == (*group, len(durations))
        for quantile, value in zip((0.5, 0.9, 0.99), row[4:]):
            fraction_below = sum(other < value for other in durations) / len(durations)
            assert (
                fraction_below - 0.005
                <= quantile
                <= fraction_below + durations.count(value) / len(durations) + 0.005
            )
            assert value in durations


def test_frequent_unmapped_notes_are_found_and_counted_exactly(results):
    results.assert_columns(
        "approx_frequent_unmapped_notes",
        ["note", "status", "estimated_rows", "unmapped_rows"],
        """SELECT note_key AS note, status, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS unmapped_rows
        FROM calls WHERE NOT mapped GROUP BY 1, 2 QUALIFY 500 * estimated_rows >= unmapped_rows""",
    )


def test_note_at_frequency_threshold_is_found_in_high_cardinality_data(spark):
    notes_df = spark.range(100_000, numPartitions=5).selectExpr(
        "CASE WHEN id % 500 = 0 THEN 'often' WHEN id % 1001 = 0 THEN 'rare' ELSE string(id) END AS note_key",
        "string(NULL) AS status",
        "false AS mapped",
    )
    assert values(frequent_unmapped_notes(notes_df)) == [("often", "", 200, 100_000)]


def normalize_note(note):
    decomposed = unicodedata.normalize("NFD", note.lower().replace("đ", "d"))
    return "".join(
        char
        for char in decomposed
        if not unicodedata.combining(char) and not char.isspace()
    )


def is_variant(note, label):
    """Return whether the note starts with the label or is within edit distance 1 of it."""
    shorter, longer = sorted((note, label), key=len)
    edit_positions = range(len(longer)) if len(longer) - len(shorter) < 2 else ()
    return note.startswith(label) or any(
        shorter[:i] == longer[:i] and longer[i + 1 :] in (shorter[i:], shorter[i + 1 :])
        for i in edit_positions
    )


def test_suggested_codes_are_correct_for_misspelled_and_extended_notes(results):
    sql = """SELECT note_key AS note, status, count(*) AS call_rows FROM calls
        WHERE NOT mapped AND note_key <> '' AND status IN (SELECT status FROM outcomes) GROUP BY ALL"""
    results.assert_columns("learn_outcome_codes", ["note", "status", "call_rows"], sql)
    labels = [
        (normalize_note(note), status, code)
        for note, status, code in results.exact("FROM outcomes")
    ]
    correct = []
    for row in results.rows("learn_outcome_codes"):
        candidates = [
            (label, code) for label, status, code in labels if status == row["status"]
        ]
        assert (
            row["suggested_code"] in {code for _, code in candidates}
            and 0 <= row["confidence"] <= 1
        )
        matching_codes = {
            code
            for label, code in candidates
            if len(label) >= 5 and is_variant(normalize_note(row["note"]), label)
        }
        correct += (
            [row["suggested_code"] in matching_codes]
            if len(matching_codes) == 1
            else []
        )
    assert correct and sum(correct) >= 0.98 * len(correct)


def test_forecast_beats_constant_baseline_without_data_leakage(spark, sample):
    rows = sample.rows("forecast_inbound_volume")
    error, baseline_error = (
        sum(abs(row[column] - row["actual"]) for row in rows)
        for column in ("forecast", "baseline")
    )
    assert error < 0.7 * baseline_error
    history_df = Dataset(spark, data_dir("sf0.01")).kept_calls.filter(
        F.col("call_date") <= TRAINING_PERIOD[1]
    )
    assert values(
        forecast_support_calls(history_df, *TRAINING_PERIOD), "forecast"
    ) == sorted(row["forecast"] for row in rows)


def test_forecast_covers_every_hour_for_each_training_site(results):
    results.assert_columns(
        "forecast_inbound_volume",
        ["site_id", "call_date", "call_hour", "actual", "baseline"],
        """, support AS (FROM clean WHERE project = 'CS-VT' AND NOT is_transfer_leg),
        sites AS (
            SELECT site_id, count(*) / 336 AS baseline FROM support
            WHERE call_date BETWEEN DATE '2025-03-17' AND DATE '2025-03-30' GROUP BY ALL
        )
        SELECT site_id, call_date, call_hour, count(row_id) AS actual, baseline FROM (
            SELECT site_id, baseline, DATE '2025-03-31' + (hour // 24)::INT AS call_date, (hour % 24)::INT AS call_hour
            FROM (SELECT *, unnest(range(168)) AS hour FROM sites)
        ) LEFT JOIN support USING (site_id, call_date, call_hour) GROUP BY ALL""",
    )
    assert all(
        0 <= row["forecast"] < float("inf")
        for row in results.rows("forecast_inbound_volume")
    )


def test_contact_probability_beats_base_rate_without_label_leakage(spark, sample):
    rows = sorted(sample.rows("predict_contact_chance"), key=lambda row: row["row_id"])
    base_rate = sum(row["connected"] for row in rows) / len(rows)
    assert sum((row["chance"] - row["connected"]) ** 2 for row in rows) / len(
        rows
    ) < 0.97 * base_rate * (1 - base_rate)
    attempts_df = outbound_attempts(Dataset(spark, data_dir("sf0.01")).kept_calls)
    masked_df = attempts_df.withColumn(
        "status", F.when(F.col("call_date") < day(31), F.col("status")).otherwise("")
    )
    assert values(
        predict_contact_chance(masked_df, day(31)), "chance", order="row_id"
    ) == [row["chance"] for row in rows]


def test_every_held_out_attempt_gets_a_contact_probability(results):
    sql = """SELECT row_id, status = 'CONNECTED' AS connected FROM clean
        WHERE direction = 'OUT' AND NOT is_transfer_leg AND call_date >= DATE '2025-03-31'"""
    results.assert_columns("predict_contact_chance", ["row_id", "connected"], sql)
    assert all(0 < row["chance"] < 1 for row in results.rows("predict_contact_chance"))


def test_detectors_rarely_flag_normal_data_and_handle_messy_data(spark, sample, messy):
    shifts = sample.rows("detect_unusual_shifts")
    assert 0 < sum(row["unusual"] for row in shifts) < 0.15 * len(shifts)
    # Only the audit export contains proxy punches; the timesheet data has none.
    assert any(row["suspected"] for row in sample.rows("detect_proxy_punching"))
    dataset = Dataset(spark, data_dir("sf0.01"))
    normal_punches_df = dataset["clock_punches"].join(
        dataset["staff"].select("employee_id", "site_id"), "employee_id"
    )
    activity_df = get_phone_activity(dataset["agent_states"], dataset.agents)
    assert (
        detect_proxy_punching(normal_punches_df, activity_df)
        .filter("suspected")
        .count()
        <= 1
    )
    assert messy.rows("detect_unusual_shifts")


def test_proxy_pairs_match_brute_force_pairwise_comparison(spark, messy_dir):
    for folder in (data_dir("sf0.01"), messy_dir):
        pairs = REPORTS["detect_proxy_punching"](spark, folder).toArrow()
        assert_same_rows(pairs, connect_duckdb(folder), DETECT_PROXY_PUNCHING)


def test_detects_injected_shift_anomalies_per_project_without_false_positives(spark):
    rng = random.Random(6)
    durations = {
        "login_s": 28000,
        "presence_s": 28800,
        "ready_s": 25000,
        "personal_s": 300,
        "productive_s": 18000,
    }
    make_shift = partial(dict, durations, sessions=1, punch_groups=2)
    rows = [
        make_shift(
            project=project,
            calls=baseline_calls + rng.randrange(8),
            login_s=rng.randrange(27000, 28800),
        )
        for project, baseline_calls in (("A", 60), ("B", 180))
        for _ in range(200)
    ]
    make_no_login_shift = partial(
        make_shift,
        project="A",
        sessions=0,
        login_s=0,
        ready_s=0,
        personal_s=0,
        productive_s=0,
        calls=0,
    )
    rows += [
        make_shift(employee_id="hasty", project="A", calls=180),
        make_shift(employee_id="away", project="B", calls=183, personal_s=9000),
        make_no_login_shift(employee_id="only punched"),
        make_no_login_shift(
            employee_id="only punched in", punch_groups=1, presence_s=None
        ),
        make_no_login_shift(employee_id="absent", punch_groups=0, presence_s=None),
        make_shift(employee_id="alone", project="C", calls=999),
    ]
    schema = (
        "employee_id string, shift_date date, team string, project string, calls int, "
        + ", ".join(f"{name} int" for name in make_shift())
    )
    assert values(
        score_shifts(make_df(spark, schema, rows)).filter("unusual"),
        "employee_id",
        "feature",
    ) == [
        ("away", "personal_pct"),
        ("hasty", "calls_per_login_hour"),
        ("only punched", "logged_in_pct"),
        ("only punched in", "logged_in_pct"),
    ]


def test_flags_injected_proxy_punches_but_not_carpools_or_late_logins(spark, tmp_path):
    # Employee -> (site, punch offsets in seconds after 08:00, minutes from first punch to login).
    employees = {
        "late": (1, [31], 90),
        "late's helper": (1, [25], 2),
        "never in": (1, [308], None),
        "never in's helper": (1, [300], 2),
        "twice": (1, [600, 602, 690], 90),
        "twice's helper": (1, [698], 2),
        "behind a stranger": (1, [930], 90),
        "behind a stranger's helper": (1, [900], 2),
        "pool 1": (1, [1200], 2),
        "pool 2": (1, [1205], 2),
        "slow": (2, [28], 90),
    }
    punches, logins = [], []
    for day_of_month in range(17, 21):
        for name, (site, offsets, login_delay) in (
            employees | {f"stranger {day_of_month}": (1, [929], 2)}
        ).items():
            times = [
                at(f"{day_of_month} 08:00") + timedelta(seconds=offset)
                for offset in offsets
            ]
            punches += [(0, site, name, time, "MCC-01") for time in times]
            logins += (
                [(0, site, name, times[0] + timedelta(minutes=login_delay), "LOGIN")]
                if login_delay
                else []
            )
    crosswalk = {(name, name, "Khớp") for _, _, name, *_ in logins}
    tables = {
        "site_punches": punches,
        "agent_states": logins,
        "agent_crosswalk": crosswalk,
    }
    pairs_df = REPORTS["detect_proxy_punching"](
        spark, write_tables(spark, tmp_path, tables)
    )
    proxied_employees = ("late", "never in", "twice", "behind a stranger")
    suspected_pairs = [
        (name, f"{name}'s helper", 4, 4, True) for name in proxied_employees
    ]
    unflagged_pairs = [
        *[(helper, name) for name, helper, *_ in suspected_pairs],
        ("pool 1", "pool 2"),
        ("pool 2", "pool 1"),
    ]
    assert values(pairs_df) == sorted(
        [*suspected_pairs, *[(*pair, 4, 0, False) for pair in unflagged_pairs]]
    )

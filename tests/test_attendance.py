"""Test the attendance policy against hand-computed cases. Each case is one employee's shift on March 18."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from callfloor.jobs.monthly_close import SCHEMA, close_months, read_closed_months
from callfloor.operators.workforce import attendance
from callfloor.operators.workforce.payroll import compute_pay_adjustments
from callfloor.operators.workforce.shifts import build_shift_windows
from callfloor.operators.workforce.timesheet import (
    build_timesheet,
    collapse_double_punches,
    find_unmatched_punches,
)
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import (
    APPROVED,
    DAY_OFF,
    FIRST_HALF_OFF,
    OVERTIME,
    PENDING,
    SECOND_HALF_OFF,
)
from tests.support import LOOKUP_ROWS, at, day, make_df, values

# Employee ID -> (shift code, punches, requests, expected column values of the assessed shift).
CASES = {
    "plain": (
        "DAY",
        ["18 07:50", "18 17:10"],
        [],
        {"presence_s": 500 * 60, "late_min": 0, "overtime_min": 0},
    ),
    "double": (
        "DAY",
        ["18 08:04", "18 08:06", "18 16:58", "18 17:02"],
        [],
        {"late_min": 0, "exit_at": at("18 17:02")},
    ),
    "night": (
        "NIGHT",
        ["18 21:45", "19 06:00"],
        [],
        {"presence_s": 465 * 60, "paid_s": 450 * 60},
    ),
    "no exit": (
        "DAY",
        ["18 12:30"],
        [],
        {"punch_status": "no_exit", "presence_s": None, "early_min": None},
    ),
    "no entry": (
        "DAY",
        ["18 12:30:01", "18 12:31"],
        [],
        {"punch_status": "no_entry", "exit_at": at("18 12:31")},
    ),
    "at reach": ("DAY", ["18 04:00", "18 21:00:01"], [], {"punch_status": "no_exit"}),
    "brief": (
        "DAY",
        ["18 08:00", "18 08:05"],
        [],
        {"presence_s": 0, "half_workday": True},
    ),
    "in grace": ("DAY", ["18 08:04:59", "18 16:55:01"], [], {"deducted_min": 0}),
    "late": (
        "DAY",
        ["18 08:30:59", "18 16:55"],
        [],
        {"late_min": 30, "deducted_min": 35, "half_workday": False},
    ),
    "very late": (
        "DAY",
        ["18 08:31", "18 16:50"],
        [],
        {"late_min": 31, "deducted_min": 10, "half_workday": True},
    ),
    "morning off": (
        "DAY",
        ["18 12:58", "18 17:00"],
        [(FIRST_HALF_OFF, 4, APPROVED), (SECOND_HALF_OFF, 4, APPROVED)],
        {
            "shift_start": at("18 13:00"),
            "shift_end": at("18 17:00"),
            "late_min": 0,
            "presence_s": 242 * 60,
        },
    ),
    "excused": (
        "DAY",
        [],
        [(DAY_OFF, 8, PENDING), (DAY_OFF, 8, APPROVED)],
        {"absence": "excused"},
    ),
    "waiting": ("DAY", [], [(DAY_OFF, 8, PENDING)], {"absence": "pending"}),
    "refused": (
        "DAY",
        [],
        [(DAY_OFF, 8, "Bác đơn")],
        {"absence": "unexcused", "days": 1},
    ),
    "half absent": (
        "DAY",
        [],
        [(SECOND_HALF_OFF, 4, APPROVED)],
        {"absence": "unexcused", "days": 0.5},
    ),
    "overtime": (
        "DAY",
        ["18 06:00", "18 19:59:59"],
        [
            (OVERTIME, "1.4", APPROVED),
            (OVERTIME, "1.0", APPROVED),
            (OVERTIME, "0.5", PENDING),
        ],
        {
            "overtime_min": 150,
            "approved_min": 60,
            "pending_min": 30,
            "unregistered_min": 60,
        },
    ),
}


def make_timesheet(spark, roster, punches, requests=()):
    catalog_df = make_df(spark, "shift_catalog", LOOKUP_ROWS["shift_catalog"])
    shift_windows_df = build_shift_windows(
        make_df(spark, "roster", roster),
        catalog_df,
        make_df(spark, "time_requests", requests),
    )
    punch_groups_df = collapse_double_punches(make_df(spark, "clock_punches", punches))
    return materialize(
        build_timesheet(punch_groups_df, shift_windows_df)
    ), find_unmatched_punches(punch_groups_df, shift_windows_df)


@pytest.fixture(scope="module")
def assessed(spark):
    roster = [(name, day(18), shift_code) for name, (shift_code, *_) in CASES.items()]
    punches = [
        (name, at(time))
        for name, (_, punch_times, *_) in CASES.items()
        for time in punch_times
    ]
    requests = [
        (name, day(18), request_type, Decimal(hours), approval)
        for name, (_, _, case_requests, _) in CASES.items()
        for request_type, hours, approval in case_requests
    ]
    timesheet_df, _ = make_timesheet(spark, roster * 2, punches * 2, requests * 2)
    no_logins_df = timesheet_df.withColumns(
        {"sessions": F.lit(0), "team": F.lit("A"), "project": F.lit("TS-BH")}
    )
    return materialize(
        attendance.assess_shifts(
            no_logins_df, make_df(spark, "time_requests", requests)
        )
    )


@pytest.mark.parametrize("name", CASES)
def test_assessed_shift_matches_expected_values(assessed, name):
    (shift,) = assessed.filter(F.col("employee_id") == name).collect()
    *_, expected = CASES[name]
    assert {column: shift[column] for column in expected} == expected


def test_pay_uses_effective_rate_and_holiday_premium(spark, assessed):
    rates = [
        ("NV1", 1, 10_000),
        ("NV1", 18, 20_000),
        ("NV1", 18, 30_000),
        ("NV1", 19, 90_000),
        ("nv2", 1, 10_000),
    ]
    rates += [("NV3", 1, 10_000), ("NV3", 18, 0)]
    rate_history = [
        (row_id, employee_id, day(day_of_month), Decimal(rate))
        for row_id, (employee_id, day_of_month, rate) in enumerate(rates)
    ]
    shifts_df = assessed.filter("employee_id = 'plain'").withColumn(
        "employee_id", F.explode(F.lit(["NV1", "NV2", "NV3"]))
    )
    pay_df = compute_pay_adjustments(
        shifts_df,
        make_df(spark, "pay_rates", rate_history),
        make_df(spark, "public_holidays", [(day(18),)] * 2),
    )
    assert values(pay_df, "unpriced_shifts", "net_adjustment", order="employee_id") == [
        (0, 720_000),
        (1, 0),
        (1, 0),
    ]


def test_pay_adjustments(spark, assessed):
    rate_history = [
        (0, name, day(1), Decimal(50_000)) for name in values(assessed, "employee_id")
    ]
    pay_df = compute_pay_adjustments(
        assessed,
        make_df(spark, "pay_rates", rate_history),
        make_df(spark, "public_holidays", []),
    )
    adjustments = dict(values(pay_df, "employee_id", "net_adjustment"))
    assert {name: adjustments[name] for name in ("plain", "excused", "waiting")} == {
        "plain": 0,
        "excused": 0,
        "waiting": 0,
    }
    assert adjustments["late"] == Decimal("-29166.67")
    assert adjustments["very late"] == Decimal("-208333.33")
    assert (adjustments["refused"], adjustments["half absent"]) == (-400_000, -200_000)
    assert (adjustments["night"], adjustments["overtime"]) == (120_000, 75_000)


def test_double_punches_merge_across_midnight_and_split_at_five_minute_gap(spark):
    times = ["18 23:52:00", "18 23:56:59", "18 23:56:59", "19 00:01:58", "19 00:06:58"]
    punch_groups_df = collapse_double_punches(
        make_df(
            spark,
            "clock_punches",
            [("a", at(time)) for time in times] + [(" ", at("18 08:00"))],
        )
    )
    assert values(punch_groups_df) == [
        ("a", at(times[0]), at(times[3]), 3),
        ("a", at(times[4]), at(times[4]), 1),
    ]


def test_punch_between_shifts_matches_earlier_shift_and_out_of_range_punch_is_unmatched(
    spark,
):
    roster = [("a", day(18), "NIGHT"), ("a", day(19), "DAY")]
    timesheet_df, unmatched_df = make_timesheet(
        spark, roster, [("a", at("19 07:00")), ("a", at("21 07:00"))]
    )
    assert values(timesheet_df, "punch_status", order="shift_date") == [
        "no_entry",
        "no_punch",
    ]
    assert values(unmatched_df, "first_at") == [at("21 07:00")]


def test_fourth_violation_exceeds_monthly_allowances(spark):
    days_by_employee = {"three": (3, 4, 5), "five": (3, 4, 5, 10, 11)}
    roster = [
        (name, day(day_of_month), "DAY")
        for name, days in days_by_employee.items()
        for day_of_month in days
    ]
    timesheet_df, _ = make_timesheet(
        spark,
        roster,
        [(name, at(f"{shift_date.day:02d} 08:05")) for name, shift_date, _ in roster],
    )
    assert values(
        attendance.count_missing_punches(timesheet_df),
        "employee_id",
        "over_allowance",
        "exceeded_on",
    ) == [
        ("five", True, day(10)),
        ("three", False, None),
    ]
    assert values(
        attendance.count_late_arrivals(timesheet_df), "late_min", "grade", "loses_bonus"
    ) == [
        (15, "yellow", False),
        (25, "red", True),
    ]


def test_rerunning_monthly_close_overwrites_only_that_month(spark, tmp_path):
    close_months(
        make_df(
            spark,
            SCHEMA,
            [("a", "2025-03", 20), ("a", "2025-04", 5), ("b", "2025-04", 5)],
        ),
        str(tmp_path),
    )
    close_months(make_df(spark, SCHEMA, [("a", "2025-04", 21)]), str(tmp_path))
    assert values(read_closed_months(spark, str(tmp_path)), "month", "shifts") == [
        ("2025-03", 20),
        ("2025-04", 21),
    ]

"""Tests for sessions, KPIs, grading and identity resolution against hand-calculated results."""

from decimal import Decimal

import pytest

from callfloor.errors import InputError
from callfloor.functions.grading import DEFAULT_BANDS, KpiBands
from callfloor.operators.workforce import kpis
from callfloor.operators.workforce.checks import check_state_log
from callfloor.operators.workforce.facts import with_sessions
from callfloor.operators.workforce.identity import find_identity_clusters
from callfloor.operators.workforce.matching import propose_matches
from callfloor.operators.workforce.scorecard import rank_agents
from callfloor.operators.workforce.shifts import build_shift_windows
from callfloor.operators.workforce.states import (
    build_login_sessions,
    build_state_intervals,
)
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import MEAL_BREAK, PERSONAL_TIME
from tests.support import LOOKUP_ROWS, at, day, make_df, values

FACTS_SCHEMA = (
    "employee_id string, shift_date date, team string, project string, presence_s bigint, calls bigint, "
    "successes bigint, sessions bigint, login_s bigint, ready_s bigint, productive_s bigint"
)

# (extension, time, state, reason) in arrival order. EXT1 and EXT5 map to employee NV1.
EVENTS = [
    ("EXT1", "18 07:30", "LOGIN", None),
    ("EXT1", "18 08:00", "READY", None),
    ("ext 1", "18 08:00", "LOGOUT", None),
    ("EXT1", "18 13:00", "NOT_READY", PERSONAL_TIME),
    ("EXT1", "18 12:00", "NOT_READY", MEAL_BREAK),
    ("EXT1", "18 13:30", "READY", None),
    ("EXT1", "18 16:00", "LOGOUT", None),
    ("EXT1", "18 21:00:01", "NOT_READY", " "),
    ("EXT5", "18 16:30", "LOGIN", None),
    ("EXT5", "19 09:00", "LOGOUT", None),
    ("EXT1", "20 08:00", "LOGIN", None),
    ("EXT9", "20 08:00", "BUSY", None),
    ("", "20 08:00", "READY", None),
]


def make_agent_states(spark, events):
    rows = [
        (event_id, 1, ext, at(time), *rest)
        for event_id, (ext, time, *rest) in enumerate(events, start=1)
    ]
    return make_df(spark, "agent_states", rows)


@pytest.fixture(scope="module")
def intervals(spark):
    return materialize(build_state_intervals(make_agent_states(spark, EVENTS)))


@pytest.fixture(scope="module")
def windows(spark):
    roster_df = make_df(
        spark,
        "roster",
        [("NV1", day(day_of_month), "DAY") for day_of_month in (18, 19, 20)],
    )
    catalog_df = make_df(spark, "shift_catalog", LOOKUP_ROWS["shift_catalog"])
    return materialize(
        build_shift_windows(roster_df, catalog_df, make_df(spark, "time_requests", []))
    )


def test_session_durations_are_summed_by_state_and_null_when_unclosed(intervals):
    assert values(build_login_sessions(intervals).drop("login_at", "logout_at")) == [
        ("EXT1", False, None, None, None, None),
        ("EXT1", True, 510 * 60, 390 * 60, 3600, 1800),
        ("EXT5", True, 990 * 60, 0, 0, 0),
    ]


def test_check_state_log_reports_data_quality_issues(spark, lookups, windows):
    assert values(
        check_state_log(make_agent_states(spark, EVENTS), lookups.agents, windows)
    ) == [
        (3, "duplicate_key"),
        (5, "out_of_order"),
        (8, "no_reason"),
        (8, "outside_session"),
        (8, "outside_shift"),
        (11, "unclosed_login"),
        (12, "outside_session"),
        (12, "unknown_agent"),
        (12, "unknown_state"),
        (13, "no_key"),
    ]


def test_adherence_counts_session_in_every_overlapping_shift(
    lookups, intervals, windows
):
    shifts_df = with_sessions(
        windows, windows, build_login_sessions(intervals), lookups.agents
    )
    assert values(shifts_df, "sessions", "login_s", order="shift_date") == [
        (2, (450 + 990) * 60),
        (0, 0),
        (1, None),
    ]
    adherence_df = kpis.compute_adherence(
        kpis.with_schedule_overlap(shifts_df, windows, intervals, lookups.agents)
    )
    assert values(adherence_df) == [
        ("NV1", 2, 18 * 3600, (480 + 30 + 60) * 60, 1800, 50.0)
    ]


def test_group_rates_are_ratios_of_sums_over_shifts_with_known_presence(spark):
    shifts = [
        ("a", 3600, 30),
        ("b", 7200, 10),
        ("b", 3600, 0),
        ("b", None, 99),
        ("c", 0, 0),
    ]
    df = make_df(
        spark,
        FACTS_SCHEMA,
        [
            (emp_id, day(18), "T", "P", presence, calls)
            for emp_id, presence, calls in shifts
        ],
    )
    assert values(
        kpis.compute_rate_by_level(df, kpis.CALLS_PER_HOUR),
        "unit",
        "shifts",
        "calls_per_hour",
    ) == [
        ("", 4, 10.0),
        ("T", 4, 10.0),
        ("a", 1, 30.0),
        ("b", 2, 10 / 3),
        ("c", 1, None),
    ]


def test_negative_gap_does_not_offset_wasted_time_in_other_shifts(spark):
    shifts = [
        {"team": "T", "shift_date": day(23), "presence_s": 9000, "login_s": 9000 - gap}
        for gap in (901, 901, -5000)
    ]
    wasted_hours_df = kpis.compute_wasted_hours(
        make_df(spark, FACTS_SCHEMA, shifts), hourly_cost=Decimal(9)
    )
    assert values(wasted_hours_df) == [("T", day(17), 3, 2, Decimal("0.01"), "green")]


@pytest.mark.parametrize(
    "metric, project, grades",
    [
        (
            "calls_per_hour",
            "TS-BH",
            {17.9: "red", 18: "yellow", 21: "green", 27: "green", 99: "yellow"},
        ),
        (
            "calls_per_hour",
            "CS-VT",
            {5.4: "red", 5.5: "yellow", 6.5: "green", 101: "green"},
        ),
        ("calls_per_hour", "KS-HL", {21: None}),
        (
            "average_handle_time",
            "TS-BH",
            {149: "red", 150: "yellow", 170: "green", 260: "yellow", 261: "red"},
        ),
        (
            "occupancy",
            "CS-VT",
            {
                65: "yellow",
                85: "green",
                90: "yellow",
                100: "red",
                100.1: "check",
                None: None,
            },
        ),
        (
            "shrinkage",
            "",
            {-0.1: "check", 0: "green", 12: "green", 20: "yellow", 20.1: "red"},
        ),
    ],
)
def test_value_on_band_boundary_gets_better_grade(spark, metric, project, grades):
    df = make_df(
        spark, "value double, project string", [(value, project) for value in grades]
    )
    assert (
        dict(df.select("value", DEFAULT_BANDS.grade(metric, "value")).collect())
        == grades
    )


def test_bands_load_from_config(spark):
    bands = KpiBands.from_dict(
        {
            "version": "v2",
            "bands": [{"metric": "m", "green": [2, None], "yellow": [1, None]}],
        }
    )
    assert values(spark.range(3).withColumn("grade", bands.grade("m", "id"))) == [
        (0, "red"),
        (1, "yellow"),
        (2, "green"),
    ]
    with pytest.raises(InputError):
        KpiBands.from_dict({"bands": []})


def test_equal_ratios_share_a_rank_and_ineligible_employees_are_unranked(spark):
    # Employee ID -> (shift count, presence seconds, calls, login seconds). The last three are per shift.
    employees = {
        "a": (8, 3000, 1, 100),
        "b": (8, 9000, 3, 100),
        "c": (8, 9000, 1, 100),
        "early": (8, 3000, 9, 100),
        "few": (7, 3000, 9, 100),
        "over": (8, 3000, 9, 3001),
        "unsure": (7, 3000, 9, 100),
    }
    rows = [
        (
            emp_id,
            day(shift_index + 1),
            "T",
            "CS-VT",
            presence_s,
            calls,
            0,
            1,
            login_s,
            100,
            50,
        )
        for emp_id, (shift_count, presence_s, calls, login_s) in employees.items()
        for shift_index in range(shift_count)
    ]
    ranks_df = rank_agents(
        make_df(spark, FACTS_SCHEMA, rows),
        make_df(
            spark,
            "agent_crosswalk",
            [("EXT1", " unsure", None), ("EXT2", "a", "Khớp ")],
        ),
        make_df(
            spark,
            "clock_punches",
            [("early", at("01 23:59:59")), ("a", at("02 00:00"))],
        ),
        make_df(
            spark,
            "staff",
            [{"employee_id": emp_id, "hire_date": day(2)} for emp_id in employees],
        ),
    )
    assert values(ranks_df, "project_rank", "unranked_reason", order="employee_id") == [
        (1, None),
        (1, None),
        (3, None),
        (None, "before_hire"),
        (None, "few_shifts"),
        (None, "rate_above_100"),
        (None, "unconfirmed_match"),
    ]


def test_matching_counts_each_login_once_per_unmapped_employee_at_same_site(spark):
    logins = [
        ("EXT7", "18 08:10", "LOGIN"),
        ("EXT7", "19 08:10", "LOGIN"),
        ("EXT8", "25 08:10", "LOGIN"),
    ]
    punches = {
        "eager": ["18 07:50", "18 08:00", "18 08:05", "19 07:09:59", "19 08:10:01"],
        "exact": ["18 07:10", "19 08:10"],
        "elsewhere": ["18 08:00", "19 08:00"],
        "NV1": ["18 08:00", "19 08:00"],
    }
    proposals_df = propose_matches(
        make_agent_states(spark, logins),
        make_df(spark, "agent_crosswalk", LOOKUP_ROWS["agent_crosswalk"]),
        make_df(
            spark,
            "clock_punches",
            [(emp_id, at(time)) for emp_id, times in punches.items() for time in times],
        ),
        make_df(
            spark,
            "staff",
            [
                {"employee_id": emp_id, "site_id": 1 + (emp_id == "elsewhere")}
                for emp_id in punches
            ],
        ),
    )
    assert values(proposals_df) == [("EXT7", 2, "exact", 2), ("EXT8", 1, None, 0)]


def test_clusters_merge_on_shared_extensions_and_distinguish_node_types(spark):
    crosswalk_df = make_df(
        spark, "agent_crosswalk", [("X1", " C "), ("x 2", "B"), ("A", None)]
    )
    staff_df = make_df(
        spark, "staff", [("B", "", "X1"), ("A", "", "X2"), ("D", "", " ")]
    )
    assert values(find_identity_clusters(crosswalk_df, staff_df)) == [
        *[("employee", emp_id, "A", 3, 2, True) for emp_id in "ABC"],
        ("employee", "D", "D", 1, 0, False),
        ("extension", "A", "A", 0, 1, False),
        *[("extension", ext, "A", 3, 2, True) for ext in ("X1", "X2")],
    ]

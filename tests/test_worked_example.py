"""Test reports on a small synthetic call center dataset. All expected rows were calculated by hand."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from callfloor.operators.workforce import kpis
from callfloor.vocabulary import (
    APPROVED,
    DAY_OFF,
    MEAL_BREAK,
    OVERTIME,
    PENDING,
    PERSONAL_TIME,
)
from tests.support import (
    INBOUND_CALL,
    LOOKUP_ROWS,
    at,
    make_call_records,
    day,
    make_df,
    values,
)

SALES = "TS-BH"
SUPPORT = "CS-VT"
SALE = "đã ký hồ sơ"
APRIL_1 = date(2025, 4, 1)
APRIL_7 = date(2025, 4, 7)
NIGHT_LOGOUT = datetime(2025, 4, 1, 5, 30)
ABANDONED = {
    **INBOUND_CALL,
    "status": "ABANDONED",
    "agent_raw": "",
    "note": "",
    "talk_s": "0",
}

CALLS = {
    "1 plain": {},
    "2 repeat": {"call_id": "CG000001"},
    "3 sale": {
        "started_raw": "2025-03-18 13:00:00",
        "note": SALE,
        "talk_s": "3570",
        "customer_id": " kh20001",
    },
    "4 silent sale": {
        "started_raw": "2025-03-18 12:00:00",
        "note": SALE,
        "talk_s": "0",
    },
    "5 leg": {
        "parent_call_id": "CG000001",
        "agent_raw": "ext 5",
        "note": SALE,
        "customer_id": "KH20002",
    },
    "6 stuck": {"talk_s": "7201"},
    "7 unreadable": {
        "started_raw": "2025-03-18 13:00:00",
        "agent_raw": "EXT2",
        "acw_s": "x",
        "note": None,
    },
    "8 late": {
        "started_raw": "2025-03-18 12:59:59",
        "agent_raw": "EXT2",
        "note": SALE,
        "talk_s": "1050",
    }
    | {"file_date": day(20)},
    "9 unclocked sale": {
        "started_raw": "2025-03-19 10:00:00",
        "note": SALE,
        "file_date": day(19),
    },
    "10 night": {
        **INBOUND_CALL,
        "started_raw": "2025-04-01 05:59:59",
        "agent_raw": "EXT3",
        "file_date": APRIL_1,
    },
    "11 abandoned": {**ABANDONED, "started_raw": "2025-03-18 13:29:59"},
    "12 garbled": {
        "started_raw": "?",
        "project": None,
        "agent_raw": "EXT9",
        "note": " ",
    },
    "13 too early": {
        "started_raw": "2025-03-17 05:59:59",
        "agent_raw": "EXT4",
        "file_date": day(17),
    }
    | {"note": "(trống)", "status": "NO_ANSWER"},
    "14 too late": {
        "started_raw": "2025-04-07 06:00:00",
        "agent_raw": "EXT4",
        "note": "rồi",
        "file_date": APRIL_7,
    },
    "15 just in": {
        "started_raw": "2025-04-07 05:59:59",
        "agent_raw": "ext4",
        "call_id": None,
        "file_date": APRIL_7,
    },
}
STATES = [
    ("EXT1", at("18 08:00"), "LOGIN"),
    ("EXT1", at("18 08:00"), "READY"),
    ("EXT1", at("18 08:10"), "READY"),
    ("EXT1", at("18 12:00"), "NOT_READY", MEAL_BREAK),
    ("EXT1", at("18 13:00"), "READY"),
    ("EXT1", at("18 16:00"), "NOT_READY", PERSONAL_TIME),
    ("EXT1", at("18 16:30"), "LOGOUT"),
    ("EXT1", at("18 16:40"), "READY"),
    ("EXT1", at("19 08:10"), "LOGIN"),
    ("EXT1", at("19 08:20"), "READY"),
    ("ext 2", at("18 12:00"), "LOGIN"),
    ("ext 2", at("18 12:45"), "READY"),
    ("ext 2", at("18 13:15"), "NOT_READY", "Họp"),
    ("ext 2", at("18 17:00"), "LOGOUT"),
    ("EXT3", at("31 22:00"), "LOGIN"),
    ("EXT3", NIGHT_LOGOUT, "LOGOUT"),
]
PUNCHES = {
    "NV1": [at("18 08:00"), at("18 17:00"), at("18 17:00"), at("19 08:10")],
    "NV2": [at("18 12:00"), at("18 17:00")],
    "NV3": [at("31 22:00"), datetime(2025, 4, 1, 7)],
    "NV4": [at("18 08:00"), at("18 08:30")],
    "NV9": [at("18 08:00")],
}
SOURCE_TABLES = {
    **LOOKUP_ROWS,
    "call_log": make_call_records(CALLS.values()),
    "agent_states": [(row_id, 1, *state) for row_id, state in enumerate(STATES)],
    "clock_punches": [
        (employee_id, time, "MCC-01")
        for employee_id, times in PUNCHES.items()
        for time in times
    ]
    + [("NV9", at("18 08:00"), "X"), (None, None, None)],
    "staff": [
        ("NV1", "", "", 1, "A", SALES, day(1)),
        ("NV2", "", "", 1, "A", SALES, day(18)),
        ("NV3", "", "", 1, "B", SUPPORT, None),
        ("NV4", "", "", 1, None, SALES, day(19)),
    ],
    "roster": [("NV1", day(day_of_month), "DAY") for day_of_month in (18, 18, 19)]
    + [("NV2", day(day_of_month), "DAY") for day_of_month in (18, 19, 20, 21)]
    + [("NV1", day(20), "OFF"), ("NV3", day(31), "NIGHT"), ("NV4", day(18), "DAY")],
    "time_requests": [
        ("NV2", day(19), DAY_OFF, None, APPROVED),
        ("NV2", day(20), DAY_OFF, None, PENDING),
        *[("NV3", day(31), OVERTIME, Decimal("0.5"), APPROVED)] * 2,
    ],
    "switchboard_totals": [
        *[(1, day(21), SALES, 7)] * 2,
        (1, day(21), SUPPORT, 2),
        (2, day(20), SALES, 5),
    ],
}


def expected_rate_rows(project, employee_metrics, team_metrics, project_metrics):
    """Build the expected rows of a rate report at employee, team and project level."""
    by_level = {
        "employee": employee_metrics,
        "team": team_metrics,
        "project": {"": project_metrics},
    }
    return [
        (level, project, unit, *metrics)
        for level in by_level
        for unit, metrics in by_level[level].items()
    ]


def expected_night_agent_rows(*metrics):
    return expected_rate_rows(SUPPORT, {"NV3": metrics}, {"B": metrics}, metrics)


def expected_volume_rows(project, **buckets):
    return [
        (project, level, bucket, calls)
        for level in buckets
        for bucket, calls in buckets[level].items()
    ]


def expected_scorecard_rows(unit, project, **graded_metrics):
    return [
        (unit, metric, project, value, grade, "v1")
        for metric, (value, grade) in graded_metrics.items()
    ]


NIGHT_SCORES = {
    "calls_per_hour": (1 / 8.5, "red"),
    "login_rate": (750 / 8.5, "red"),
    "productive_rate": (120 / 306, "red"),
    "adherence": (93.75, "yellow"),
}

STREAMING_SOURCE_TABLES = {
    **LOOKUP_ROWS,
    "call_log": make_call_records(
        [
            *[{**INBOUND_CALL, "started_raw": "2025-03-18 10:29:59"}] * 17,
            *[ABANDONED] * 3,
            {**ABANDONED, "call_id": "CG000020", "file_date": day(20)},
            {**ABANDONED, "call_id": "leg", "parent_call_id": " CG000020 "},
            {**ABANDONED, "started_raw": "?"},
            *[
                {**call, "started_raw": "2025-03-18 10:30:00", "call_id": "two"}
                for call in (INBOUND_CALL, ABANDONED)
            ],
            *[
                {
                    **ABANDONED,
                    "site_id": 2,
                    "call_id": "",
                    "row_id": 99,
                    "file_date": day(n),
                }
                for n in (18, 19)
            ],
            *[
                {
                    "started_raw": "2025-03-18 12:00:00",
                    "call_id": "last",
                    "parent_call_id": "CG000018",
                }
            ]
            * 2,
            {
                "started_raw": "2025-03-18 12:00:01",
                "call_id": "too late",
                "parent_call_id": "CG000018",
            },
            {
                "started_raw": "2025-03-18 09:59:59",
                "call_id": "too early",
                "parent_call_id": "CG000018",
            },
            {"call_id": "elsewhere", "parent_call_id": "CG000018", "site_id": 2},
            {"call_id": "itself", "parent_call_id": "itself"},
            *[
                {
                    "started_raw": "2025-03-18 21:00:00",
                    "call_id": "night",
                    "agent_raw": "ext 1",
                }
            ]
            * 2,
            *[{"started_raw": "2025-03-18 07:59:59", "call_id": None}] * 2,
            {"started_raw": "2025-03-18 08:00:00"},
            {"started_raw": "2025-03-23 10:00:00", "agent_raw": None},
        ]
    ),
    "agent_states": [
        (1, 1, "EXT1", at("18 08:00"), "LOGIN"),
        (3, 1, "EXT1", at("18 09:00"), "READY"),
        (2, 2, "ext 1", at("18 09:00"), "NOT_READY", " x "),
        (4, 1, "EXT1", at("18 08:30"), "LOGIN"),
        (5, 1, "EXT1", at("18 10:00"), "ready"),
        (6, 1, "EXT1", None, "LOGOUT"),
        (7, 1, " ", at("18 10:00"), "READY"),
        (8, 1, "EXT2", at("18 10:00"), "LOGOUT"),
    ],
}
EXPECTED_STREAMING_RESULTS = {
    "stream_queue_monitor": [
        (1, at("18 10:00"), 20, 17, 3, False),
        (1, at("18 10:30"), 1, 1, 1, False),
        (2, at("18 10:00"), 2, 0, 2, True),
    ],
    "stream_compliance_alerts": [
        ("EXT1", SALES, day(18), 3, at("18 07:59:59"), at("18 21:00")),
        ("", SALES, day(23), 1, at("23 10:00"), at("23 10:00")),
    ],
    "stream_transfer_pairs": [(1, "leg", "CG000020", 0), (1, "last", "CG000018", 7200)],
    "stream_agent_status": [
        ("EXT1", 2, "NOT_READY", " x ", at("18 09:00"), at("18 08:30")),
        ("EXT2", 1, "LOGOUT", None, at("18 10:00"), None),
    ],
}


def test_shrinkage_grades_at_threshold_boundaries(spark):
    rows = [
        (SALES, str(ready_s), 1000, ready_s)
        for ready_s in (799, 800, 879, 880, 1000, 1001)
    ]
    graded_df = kpis.compute_shrinkage(
        make_df(
            spark, "project string, team string, paid_s bigint, ready_s bigint", rows
        )
    )
    assert values(graded_df, "grade", order="ready_s") == [
        "red",
        "yellow",
        "yellow",
        "green",
        "green",
        "check",
    ]


def test_sales_rate_at_minimum_threshold_is_not_flagged(spark):
    schema = "project string, team string, employee_id string, successes bigint, presence_s bigint"
    rates_df = kpis.compute_successes_per_hour(
        make_df(
            spark, schema, [(SALES, "A", "a", 3, 18000), (SALES, "A", "b", 3, 18001)]
        )
    )
    assert values(rates_df.filter("level = 'employee'"), "unit", "below_floor") == [
        ("a", False),
        ("b", True),
    ]

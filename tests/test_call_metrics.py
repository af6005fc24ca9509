"""Test call KPIs, customer follow-ups and transfers against hand-computed cases."""

import pytest

from callfloor.operators.calls import customers, metrics, transfers
from callfloor.operators.calls.rules import (
    assign_shift_dates,
    code_outcomes,
    parse_calls,
)
from tests.support import INBOUND_CALL, at, call_log, day, make_df, values

SALE_CALL = {"note": "đã ký hồ sơ"}
TRANSFER_LEG = {"parent_call_id": "CG000001"}


@pytest.fixture
def calls(spark, lookups):
    def make_calls(*overrides):
        parsed_df = assign_shift_dates(
            parse_calls(call_log(spark, *overrides)), lookups.night_cutoff_s
        )
        return code_outcomes(parsed_df, lookups.outcomes)

    return make_calls


def test_daily_output_counts_transfer_legs_in_duration_but_not_volume(calls):
    report_df = metrics.daily_output(
        calls(
            SALE_CALL,
            {**SALE_CALL, "talk_s": "0"},
            {**SALE_CALL, **TRANSFER_LEG, "talk_s": "150", "agent_raw": "EXT2"},
            {"talk_s": "9000"},
        )
    )
    assert values(report_df) == [(day(18), "TS-BH", 3, 1, 0, 2, 1, 2, 240, 150.0)]


def test_answer_rate_grade_thresholds_are_inclusive(calls):
    abandoned_call = {**INBOUND_CALL, "status": "ABANDONED"}
    counts_by_site = {1: (9, 1), 2: (17, 3), 3: (16, 3)}
    overrides = [
        {**call, "site_id": site_id}
        for site_id, (answered, abandoned) in counts_by_site.items()
        for call in [INBOUND_CALL] * answered + [abandoned_call] * abandoned
    ]
    assert values(
        metrics.answer_rate(calls(*overrides), ["site_id"]), "grade", order="site_id"
    ) == [
        "green",
        "yellow",
        "red",
    ]


def test_close_rate_excludes_zero_talk_time_and_is_null_without_contacts(calls):
    zero_talk_call = {**SALE_CALL, "talk_s": "0"}
    rates_df = metrics.close_rate(
        calls(
            SALE_CALL,
            {"talk_s": "-1"},
            zero_talk_call,
            {**zero_talk_call, "agent_raw": "EXT2"},
        ),
        ["agent_code"],
    )
    assert values(rates_df) == [
        ("EXT1", 3, 2, 1, 50.0, "green"),
        ("EXT2", 1, 0, 0, None, None),
    ]


def test_project_handle_time_is_weighted_by_call_count(calls):
    handle_times_df = metrics.average_handle_time(
        calls({}, {}, {}, {"agent_raw": "EXT2", "talk_s": "490"})
    )
    assert values(handle_times_df, "agent_code", "aht_s", "grade") == [
        ("", 220, "green"),
        ("EXT1", 120, "red"),
        ("EXT2", 520, "red"),
    ]


def test_reconciliation_reports_discrepancies_in_both_sources(spark, calls):
    reported_totals = [
        (site_id, day(18), "TS-BH", count)
        for site_id, count in [(1, 2), (1, 2), (2, 5), (4, 1), (5, 0)]
    ]
    reconciled_df = metrics.reconcile_switchboard(
        calls({}, TRANSFER_LEG, {"site_id": 2}, {"site_id": 3}),
        make_df(spark, "switchboard_totals", reported_totals),
    )
    assert values(reconciled_df, "difference", "verdict", order="site_id") == [
        (0, "match"),
        (-4, "differs"),
        (1, "not_reported"),
        (-1, "not_logged"),
        (0, "match"),
    ]


def test_only_strictly_later_calls_count_as_breaches_or_follow_ups(calls):
    later_call = {"started_raw": "2025-03-25 10:00:30"}
    attempts_df = calls(
        {"note": "xóa số"},
        {"note": "gọi lại sau"},
        {**later_call, "note": "gọi lại sau"},
        {**later_call, "status": "BUSY"},
    )
    assert values(customers.do_not_call_breaches(attempts_df)) == [
        ("KH20001", at("18 10:00"), 2, 1, at("25 10:00:30"))
    ]
    follow_ups = values(
        customers.callback_follow_ups(attempts_df),
        "row_id",
        "next_row_id",
        "delay_s",
        "next_outcome",
    )
    assert follow_ups == [(2, 3, 7 * 86400 + 30, "Đặt lịch gọi"), (3, None, None, None)]


def test_transfer_chains_identify_roots_orphans_and_cycles(spark):
    edges = [
        ("a", ""),
        ("b", " a "),
        ("c", "b"),
        ("d", "A"),
        ("e", "d"),
        ("f", "f"),
        ("g", "f"),
        ("a", "c"),
    ]
    raw_df = call_log(
        spark,
        *[
            {
                "call_id": call_id,
                "parent_call_id": parent_id,
                "note": "x" if parent_id else "Chuyển tiếp ",
            }
            for call_id, parent_id in edges
        ]
    )
    assert values(transfers.transfer_chains(raw_df)) == [
        ("b", "root", "a", 1),
        ("c", "root", "a", 2),
        ("d", "orphan", None, None),
        ("e", "orphan", None, None),
        ("f", "cycle", None, None),
        ("g", "cycle", None, None),
    ]
    verdicts = values(
        transfers.check_transfer_parents(raw_df), "verdict", order="row_id"
    )
    assert verdicts == [
        "ok",
        "wrong_note",
        "orphan",
        "wrong_note",
        "wrong_note",
        "wrong_note",
    ]

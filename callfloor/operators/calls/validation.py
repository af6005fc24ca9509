"""Validate calls against the twelve data dictionary constraints. Violations are reported, not repaired."""

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import any_of
from callfloor.functions.text import is_full_match
from callfloor.settings import DEFAULT_RULES, CleaningRules, Direction

UNKNOWN_AGENT_CHECK = "ma_agent_la"


def _violates_direction_rule(
    rules: CleaningRules, is_invalid: Callable[[Direction], Column]
) -> Column:
    return any_of(
        (F.col("direction") == name) & is_invalid(due)
        for name, due in rules.directions.items()
    )


def _has_invalid_queue_or_project(due: Direction) -> Column:
    return (F.col("queue") != due.queue) | (F.col("project") != due.project)


def _has_invalid_status(due: Direction) -> Column:
    return ~F.col("status").isin(*due.statuses)


# Failure conditions in check order, keyed by the Vietnamese names used in tags and reports.
_CHECKS: dict[str, Callable[[CleaningRules], Column]] = {
    "ma_cuoc_goi_sai_mau": lambda rules: ~is_full_match(
        "call_id", rules.call_id_pattern
    ),
    "thoi_diem_sai_dinh_dang": lambda _: F.expr("started_at IS NULL"),
    "huong_la": lambda rules: ~F.col("direction").isin(*rules.directions),
    "huong_hang_doi_du_an_khong_khop": lambda rules: _violates_direction_rule(
        rules, _has_invalid_queue_or_project
    ),
    "du_an_la": lambda _: F.expr("NOT known_project"),
    "trang_thai_khong_thuoc_huong": lambda rules: _violates_direction_rule(
        rules, _has_invalid_status
    ),
    "ma_khach_hang_sai_mau": lambda rules: ~is_full_match(
        "customer_id", rules.customer_id_pattern
    ),
    "thoi_luong_khong_phai_so_nguyen": lambda _: F.expr("unreadable"),
    "thoi_gian_cho_bang_0": lambda _: F.expr("signed_wait_s <=> 0"),
    "dam_giu_khi_khong_ket_noi": lambda _: F.expr(
        "NOT connected AND greatest(talk_s, hold_s, 0) > 0"
    ),
    UNKNOWN_AGENT_CHECK: lambda _: F.expr("unknown_code"),
    "ghi_chu_chua_co_mapping": lambda _: F.expr("NOT mapped"),
}
CHECK_NAMES = tuple(_CHECKS)


def validate_calls(calls: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Add the ``failed_checks`` bitmask, with the first check in the lowest bit. It is 0 if all checks pass."""
    bits = [
        F.when(check(rules), 1 << index).otherwise(0)
        for index, check in enumerate(_CHECKS.values())
    ]
    return calls.withColumn("failed_checks", reduce(add, bits))


def failed_check_condition(check_name: str) -> str:
    """Return a SQL predicate matching the validated calls that failed the given check."""
    return f"failed_checks & {1 << CHECK_NAMES.index(check_name)} > 0"


def list_violations(validated_calls: DataFrame, *columns: str) -> DataFrame:
    """Return one row per call and failed check, with the given columns, ``check_no`` and ``check_name``."""
    names_sql = ", ".join(
        f"IF({failed_check_condition(name)}, '{name}', NULL)" for name in CHECK_NAMES
    )
    return (
        validated_calls.selectExpr(
            *columns,
            f"posexplode(IF(failed_checks > 0, array({names_sql}), NULL)) AS (index, check_name)",
        )
        .filter("check_name IS NOT NULL")
        .selectExpr(*columns, "index + 1 AS check_no", "check_name")
    )

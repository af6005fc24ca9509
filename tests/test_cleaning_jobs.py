"""Test the cleaning jobs end to end, from input files to stored output, mostly through the CLI."""

import csv
import json
from datetime import date
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from callfloor.jobs.period import PeriodTable
from callfloor.plans.cleaning import compare_rule_versions
from tests.support import (
    LOOKUP_ROWS,
    call_log,
    make_call_records,
    day,
    values,
    write_tables,
)

DUPLICATE_CALL = {"call_id": "CG000001", "note": ' a "b",\nc\\ ', "talk_s": "-5"}


def snapshot_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_compare_rule_versions_reports_and_writes_changes(spark, tmp_path):
    early_call, late_call = (
        {"started_raw": f"2025-03-18 {time}"} for time in ("08:29:59", "21:00:00")
    )
    overrides = [
        {"talk_s": "1801"},
        {"talk_s": "1801", "call_id": "CG000001"},
        {"talk_s": "1800"},
        early_call,
        late_call,
    ]
    overrides.append({"project": None, "talk_s": "0"})
    input_dir = write_tables(
        spark, tmp_path, {**LOOKUP_ROWS, "call_log": make_call_records(overrides)}
    )
    comparison_df = compare_rule_versions(spark, input_dir, output=f"{tmp_path}/out")

    assert values(
        comparison_df.filter("old_rows + new_rows > 0").drop("rule_name", "rule_action")
    ) == [
        ("", "QT-04", 1, 1, 0, 0, None, None),
        ("TS-BH", "QT-01", 1, 1, 0, 0, 975.25, 690),
        ("TS-BH", "QT-06", 0, 1, 1, 0, 975.25, 690),
        ("TS-BH", "QT-10", 1, 1, 1, 1, 975.25, 690),
    ]
    assert (
        comparison_df.count() == 20
        and len(set(values(comparison_df.dropna(subset="rule_action"), "rule_name")))
        == 10
    )
    (run_dir,) = (tmp_path / "out").iterdir()
    changed_calls_df = spark.read.parquet(f"{run_dir}/changed_calls")
    assert values(changed_calls_df, "row_id", "old.rule_tags", "new.rule_tags") == [
        (1, "", "QT-06"),
        (4, "", "QT-10"),
        (5, "QT-10", ""),
    ]
    metadata = json.loads((run_dir / "version.json").read_text())
    assert (
        (metadata["replaces"], metadata["version"]) == ("v1", "v2")
        and metadata["date"]
        and metadata["reason"]
    )


@pytest.mark.parametrize(
    "loads",
    [*permutations([(18,), (19, 20)]), [(20,), (20, 18), (19, 18), (19,)]],
    ids=str,
)
def test_period_table_loads_are_idempotent_and_order_independent(
    spark, tmp_path, loads
):
    deliveries = [
        ("a", 19, "x"),
        ("a", 18, "x"),
        ("a", 18, "x"),
        ("b", 19, ""),
        ("b", 20, None),
        ("c", 18, "x"),
    ]
    deliveries += [("c", 20, "y"), ("c", 19, "x"), ("", 18, "x"), (None, 18, "x")]
    raw_df = call_log(
        spark,
        *[
            {"call_id": call_id, "file_date": day(day_of_month), "note": note}
            for call_id, day_of_month, note in deliveries
        ],
    )
    for days in loads:
        PeriodTable(spark, str(tmp_path)).load(
            raw_df.filter(F.dayofmonth("file_date").isin(*days))
        )
    assert values(
        PeriodTable(spark, str(tmp_path)).read(),
        "row_id",
        "deliveries",
        "files",
        "conflicting",
    ) == [
        (2, 3, 2, False),
        (4, 2, 2, False),
        (6, 3, 3, True),
        (9, 1, 1, False),
        (10, 1, 1, False),
    ]


def test_records_without_call_id_are_not_deduplicated_when_loads_reuse_row_ids(
    spark, tmp_path
):
    table = PeriodTable(spark, str(tmp_path))
    for day_of_month in (18, 19):
        table.load(call_log(spark, {"call_id": "", "file_date": day(day_of_month)}))
    assert values(table.read(), "file_date", "row_id", "deliveries") == [
        (day(18), 1, 1),
        (day(19), 1, 1),
    ]

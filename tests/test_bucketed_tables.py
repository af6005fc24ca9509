"""Test that bucketed tables avoid shuffling stored rows and skip data a batch cannot match as history grows."""

import re

import pytest
from pyspark.sql.classic.dataframe import DataFrame
from callfloor.jobs.period import PeriodTable
from callfloor.sources.tables import SCHEMAS, empty_table
from tests.support import values


@pytest.fixture
def store_scans(monkeypatch):
    """Record each bucketed table scan's row count and whether its rows were shuffled before filtering by key."""
    scans = []
    original_checkpoint = DataFrame.checkpoint

    def visit(node, shuffled):
        name = node.nodeName()
        description = node.simpleString(9)
        if name == "AdaptiveSparkPlan":
            return visit(node.executedPlan(), shuffled)
        if name.endswith("QueryStage"):
            return visit(node.plan(), shuffled)
        if re.match("Scan parquet .*callfloor_", name):
            scans.append((node.metrics().apply("numOutputRows").value(), shuffled))
        filters_by_key = re.search(
            r"Join \[key_hash.*LeftSemi|Filter.*key_hash#\d+L (IN|=)", description
        )
        for index in range(node.children().size()):
            visit(
                node.children().apply(index),
                name.endswith("Exchange") or (shuffled and not filters_by_key),
            )

    def checkpoint_and_record_scans(df):
        checkpointed_df = original_checkpoint(df)
        if "callfloor_" in (plan := df._jdf.queryExecution().executedPlan()).toString():
            visit(plan, False)
        return checkpointed_df

    monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_and_record_scans)
    return scans


def make_daily_calls(spark, day_of_month, start_id, end_id):
    """Build one day's call log with a call and a customer for each ID in ``[start_id, end_id)``."""
    lineage_exprs = [
        "id AS row_id",
        "1L AS site_id",
        f"DATE '2025-03-{day_of_month:02d}' AS file_date",
    ]
    calls_df = spark.range(start_id, end_id).selectExpr(
        *lineage_exprs, "'CG' || id AS call_id", "'KH' || id AS customer_id"
    )
    return empty_table(spark, SCHEMAS["call_log"]).unionByName(
        calls_df, allowMissingColumns=True
    )


def test_loading_1000_ids_reads_only_matching_row_groups(spark, tmp_path, store_scans):
    table = PeriodTable(spark, str(tmp_path), buckets=8)
    for step in range(3):
        table.load(
            make_daily_calls(spark, 1 + step, step * 40_000, (step + 1) * 40_000)
        )
        store_scans.clear()
        first_new_id = 10**6 * (step + 1)
        table.load(
            make_daily_calls(spark, 20 + step, first_new_id, first_new_id + 999).union(
                make_daily_calls(spark, 20 + step, step, step + 1)
            )
        )
        # The existing ID's row group (about 5,000 rows) is read twice: to locate the row, then to fetch it in full.
        assert 9_000 < sum(row_count for row_count, _ in store_scans) < 11_000
    assert table.read().count() == 3 * 40_999
    assert values(table.read().filter("deliveries > 1"), "call_id", "files") == [
        (f"CG{n}", 2) for n in range(3)
    ]

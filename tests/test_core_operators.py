"""Test the skew-resistant core operators against results computed in plain Python."""

import random
from collections import Counter
from datetime import timedelta
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.operators.core import joins
from callfloor.operators.core.graphs import connected_components, follow_pointers
from callfloor.operators.core.joins import BROADCAST_SETTING, Lookup
from callfloor.operators.core.ordering import (
    add_row_index,
    add_position_in_group,
    rank_descending,
    add_prefix_sum,
)
from callfloor.operators.core.timeline import as_of_join, add_lag_lead_aggregates
from tests.support import at, make_df, disable_broadcast_joins, session_settings, values


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so that results must span partition boundaries."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 12,
    }
    with session_settings(spark, settings):
        yield


@pytest.mark.parametrize(
    "how, expected",
    [
        ("left", [1, 2, 3, 4]),
        ("inner", [1, 2]),
        ("left_semi", [1, 2]),
        ("left_anti", [3, 4]),
    ],
)
def test_lookup_join_matches_standard_join(spark, either_join, how, expected):
    facts_df = make_df(
        spark, "id int, key string", [(1, "a"), (2, "a"), (3, "x"), (4, None)]
    )
    lookup = Lookup.measured(
        make_df(spark, "key string, value int", [("a", 1), ("b", 2), (None, 3)]),
        ["key"],
    )
    assert values(lookup.attach(facts_df, "id", how=how), "id") == expected


def test_lookup_respects_broadcast_threshold(spark):
    with session_settings(spark, {BROADCAST_SETTING: 1000}):
        assert Lookup.measured(
            make_df(spark, "key string", [("short",)]), ["key"]
        ).fits_broadcast
        assert not Lookup.measured(
            make_df(spark, "key array<string>", [(["long" * 300],)]), ["key"]
        ).fits_broadcast
        assert not Lookup.unique(spark.range(6000), ["id"], "ids").fits_broadcast


@pytest.mark.parametrize("size", [3, 6000])
def test_unique_lookup_rejects_duplicate_keys(spark, size):
    with pytest.raises(InputError, match='ids has 1 repeated key.*"id":2'):
        Lookup.unique(spark.range(size).union(spark.range(2, 3)), ["id"], "ids")


def test_salted_join_distributes_hot_key_across_partitions(spark, many_partitions):
    facts_df = spark.range(12_000).selectExpr("id", "IF(id < 8000, 0, id) AS key")
    with disable_broadcast_joins(spark):
        joined_df = Lookup.measured(
            spark.range(12_000).selectExpr("id AS key", "-id AS value"), ["key"]
        ).attach(facts_df, "id")
        rows_per_partition = Counter(
            row[0]
            for row in joined_df.select(F.spark_partition_id(), "value").collect()
        )
    assert sum(rows_per_partition.values()) == 12_000
    assert max(rows_per_partition.values()) < 2000


def test_row_index_and_prefix_sum_span_range_partitions(spark, many_partitions):
    groups = {"hot": list(range(300)), "small": [5, 7], None: [1, 2, 3]}
    df = make_df(
        spark,
        "group string, n int",
        [(group, n) for group, members in groups.items() for n in members],
    )
    result_df = add_prefix_sum(
        add_row_index(df, ["group"], ["n"], "count"), ["group"], ["n"], "n", "total"
    )
    assert set(values(result_df, "group", "n", "count", "total")) == {
        (group, n, index, total - n)
        for group, members in groups.items()
        for index, (n, total) in enumerate(zip(members, accumulate(members)))
    }


def test_position_in_group_handles_dense_sparse_and_extreme_serials(
    spark, many_partitions
):
    serials = [-(2**63), -(2**40), *range(-130, 130), 10**12, 2**63 - 1]
    df = make_df(
        spark,
        "file int, serial bigint",
        [(file, serial) for file in (1, 2) for serial in serials[::file]],
    )
    positions_df = add_position_in_group(
        df.filter("serial <> 0"), df, ["file"], "serial", "place"
    )
    assert values(positions_df, "file", "serial", "place") == [
        (file, serial, position)
        for file in (1, 2)
        for position, serial in enumerate(serials[::file])
        if serial
    ]


def test_ties_share_a_rank_and_null_scores_are_unranked(
    spark, many_partitions, either_join
):
    scores = [random.Random(index).choice([None, *range(30)]) for index in range(200)]
    ranked_df = rank_descending(
        make_df(spark, "id int, score int", enumerate(scores)),
        [],
        "score",
        "id",
        "rank",
    )
    non_null_scores = [score for score in scores if score is not None]
    expected = [
        None if score is None else 1 + sum(other > score for other in non_null_scores)
        for score in scores
    ]
    assert values(ranked_df, "rank", order="id") == expected


def test_lag_lead_aggregates_span_days_without_values(spark):
    event_values = [None, 4, None, None, None, 2, None]
    times = [
        at("01 00:00") + timedelta(hours=20 * index**2)
        for index in range(len(event_values))
    ]
    rows = [("a", time, value) for time, value in zip(times, event_values)] + [
        ("b", at("05 00:00"), 9)
    ]
    events_df = make_df(spark, "key string, time timestamp_ntz, mark int", rows)
    result_df = add_lag_lead_aggregates(
        events_df, "key", "time", {"before": F.col("mark")}, {"after": F.col("mark")}
    )
    assert values(result_df, "before", "after", order=["key", "time"]) == [
        *[(None, 2)] * 2,
        *[(4, 2)] * 3,
        *[(4, None)] * 2,
        (None, None),
    ]


def test_as_of_join_matches_latest_event_at_or_before_timestamp(spark, either_join):
    schema = "key string, time timestamp_ntz, id int"
    events_df = make_df(
        spark, schema, [("a", at("10 08:00"), 1), ("a", at("20 08:00"), 2)]
    )
    times = ["10 07:59:59", "10 08:00", "10 08:00", "20 07:59:59", "31 00:00"]
    facts_df = make_df(
        spark,
        schema,
        [
            *[("a", at(time), n) for n, time in enumerate(times)],
            ("b", at("15 00:00"), 9),
        ],
    )
    joined_df = as_of_join(
        facts_df, events_df, "key", "time", "id", "event"
    ).selectExpr("id", "event.id AS found")
    assert values(joined_df, "found", order="id") == [None, 1, 1, 1, 2, None]


def test_follow_pointers_resolves_deep_chains_and_detects_cycles(spark):
    chain = [(node, node - 1) for node in range(1, 71)]
    cycles = [(100, 100), (101, 102), (102, 103), (103, 101), (104, 103)]
    resolved_df = follow_pointers(
        make_df(spark, "node int, target int", chain + cycles)
    )
    assert values(resolved_df) == [(node, 0, node) for node, _ in chain] + [
        (node, None, None) for node, _ in cycles
    ]


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *[(200, leaf) for leaf in range(100, 120)],
        (300, 300),
    ]
    labels = dict(
        values(connected_components(make_df(spark, "node int, target int", edges)))
    )
    assert labels == {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(101, 120), 200], 100),
    }


def test_large_lookup_is_replicated_only_for_hot_keys(spark, monkeypatch):
    names_df = spark.range(5000).selectExpr("string(id) AS key", "-id AS value")
    facts_df = spark.range(15_000).selectExpr(
        "id", "string(IF(id < 10000, id % 5000, 7)) AS key"
    )
    original_join, join_inputs = joins.join_salted, []
    monkeypatch.setattr(
        joins,
        "join_salted",
        lambda *args: join_inputs.extend(args[:2]) or original_join(*args),
    )
    with disable_broadcast_joins(spark):
        joined_df = Lookup.unique(names_df, ["key"], "names").attach(facts_df, "id")
        assert (
            joined_df.filter("value = -bigint(key)").count()
            == joined_df.count()
            == 15_000
        )
    salted_facts_df, salted_lookup_df = join_inputs
    assert (
        salted_facts_df.filter("key = '7'").select(joins.SALT).distinct().count() == 64
    )
    assert salted_lookup_df.filter(F.col(joins.SALTS) != 1).count() <= 500

"""Checks that keyed tokens are collision-free and keep tables joinable."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callfloor.functions.masking import TOKEN_DIGITS, TokenKey
from callfloor.functions.text import identity_key, is_not_blank
from callfloor.operators.core.joins import Lookup
from callfloor.operators.core.parallelism import count_row_occurrences
from callfloor.sources.scratch import materialize


def build_token_mapping(
    identifiers: DataFrame, key: TokenKey, digits: int = TOKEN_DIGITS
) -> DataFrame:
    """Map ``prefix`` and ``value`` rows to each distinct ``id_key``, its token and a ``collides`` flag.

    A token is computed once per distinct key, not once per cell.
    """
    return (
        identifiers.filter(is_not_blank("value"))
        .select("prefix", identity_key("value").alias("id_key"))
        .groupBy("prefix", "id_key")
        .agg(F.count("*").alias("cells"))
        .select(
            "prefix",
            "id_key",
            key.token(F.col("prefix"), F.col("id_key"), digits).alias("token"),
            "cells",
        )
        .withColumn("collides", F.count("*").over(Window.partitionBy("token")) > 1)
    )


def activity_by_employee(
    calls: DataFrame, states: DataFrame, punches: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Count each employee's extensions, calls, customers, state changes and punches in tokenized tables."""
    employee_extensions = materialize(
        crosswalk.filter(is_not_blank("employee_id"))
        .select(
            "employee_id",
            F.when(is_not_blank("agent_code"), F.col("agent_code")).alias("agent_code"),
        )
        .distinct()
    )
    employee_lookup = Lookup.measured(employee_extensions, ["agent_code"])
    contacts = employee_lookup.attach(
        calls.selectExpr("agent_raw AS agent_code", "customer_id"),
        "customer_id",
        how="inner",
    )
    activity_counts = [
        employee_extensions.groupBy("employee_id").agg(
            F.count("agent_code").alias("extensions")
        ),
        count_row_occurrences(
            contacts.select("employee_id", "customer_id"), calls.count()
        )
        .groupBy("employee_id")
        .agg(
            F.sum("count").alias("call_rows"),
            F.count_if(is_not_blank("customer_id")).alias("customers"),
        ),
        employee_lookup.attach(
            states.groupBy("agent_code").count(), "agent_code", how="inner"
        )
        .groupBy("employee_id")
        .agg(F.sum("count").alias("state_rows")),
        punches.groupBy("employee_id").agg(F.count("*").alias("punch_rows")),
    ]
    joined = reduce(
        lambda left, right: left.join(right, "employee_id", "left"), activity_counts
    )
    return joined.fillna(0).withColumnRenamed("employee_id", "employee_token")

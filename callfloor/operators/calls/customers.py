"""Customer follow-up analysis: do-not-call breaches and promised callbacks.

Group accounts can heavily skew call volume, so no step sorts all of a customer's calls in a single task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.clock import seconds_between
from callfloor.functions.text import is_not_blank
from callfloor.operators.calls.metrics import original_calls
from callfloor.operators.core.joins import (
    SALTS,
    Lookup,
    join_salted,
    salted,
    salt_bitmask,
)
from callfloor.operators.core.timeline import add_lag_lead_aggregates
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import CALL_BACK, CONNECTED, DO_NOT_CALL, OUTBOUND


def outbound_attempts(calls: DataFrame) -> DataFrame:
    """Return the original outbound calls that have a valid start time."""
    return original_calls(calls).filter(
        f"direction = '{OUTBOUND}' AND started_at IS NOT NULL"
    )


def _customer_history(attempts_df: DataFrame) -> DataFrame:
    identified_df = attempts_df.filter(is_not_blank("customer_id"))
    return materialize(
        identified_df.select(
            "row_id", "customer_id", "started_at", "status", "outcome_l2"
        )
    )


def do_not_call_breaches(attempts_df: DataFrame) -> DataFrame:
    """Return each opted-out customer's earliest do-not-call request time and a summary of the calls made after it."""
    history_df = _customer_history(attempts_df)
    opt_outs_df = (
        history_df.filter(F.col("outcome_l2") == DO_NOT_CALL)
        .groupBy("customer_id")
        .agg(F.min("started_at").alias("blocked_at"))
    )
    is_breach = F.expr("started_at > blocked_at")
    return (
        Lookup.measured(materialize(opt_outs_df), ["customer_id"])
        .attach(history_df, "row_id", how="inner")
        .groupBy("customer_id", "blocked_at")
        .agg(
            F.count_if(is_breach).alias("later_calls"),
            F.count_if(is_breach & (F.col("status") == CONNECTED)).alias(
                "later_connected"
            ),
            F.max(F.when(is_breach, F.col("started_at"))).alias("last_breach_at"),
        )
    )


def callback_follow_ups(attempts_df: DataFrame) -> DataFrame:
    """Match each promised callback to the customer's next call, returning that call's delay and outcome."""
    history_df = _customer_history(attempts_df)
    callbacks_df = history_df.filter(F.col("outcome_l2") == CALL_BACK)
    customer_lookup = Lookup.measured(
        materialize(callbacks_df.select("customer_id").distinct()), ["customer_id"]
    )
    join_keys = ["customer_id", "started_at"]
    first_calls_df = materialize(
        salted(customer_lookup.attach(history_df, "row_id", how="left_semi"), "row_id")
        .groupBy(*join_keys)
        .agg(
            F.min(F.struct("started_at", "row_id", "outcome_l2")).alias("first_call"),
            salt_bitmask(),
        )
    )
    next_calls_df = add_lag_lead_aggregates(
        first_calls_df,
        *join_keys,
        max_before={},
        min_after={"next": F.col("first_call")},
    )
    return join_salted(
        salted(callbacks_df, "row_id"),
        next_calls_df.select(*join_keys, "next", SALTS),
        join_keys,
    ).select(
        "row_id",
        *join_keys,
        F.col("next.row_id").alias("next_row_id"),
        seconds_between("started_at", "next.started_at").alias("delay_s"),
        F.col("next.outcome_l2").alias("next_outcome"),
    )

"""Propose an employee for each unlinked extension by matching logins to preceding clock punches."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.errors import InputError
from callfloor.functions.clock import HOUR_S, epoch_seconds
from callfloor.operators.calls.lookups import agent_lookup, normalize_crosswalk
from callfloor.operators.calls.rules import resolve_agents
from callfloor.operators.core.joins import Lookup
from callfloor.operators.core.ordering import add_row_index
from callfloor.operators.core.parallelism import repartition_fixed
from callfloor.operators.workforce.states import deduplicate_state_events
from callfloor.sources.scratch import materialize
from callfloor.vocabulary import LOGIN

_SLOT_KEYS = ["site_id", "period"]
_PAIR_KEYS = ["agent_code", "employee_id"]
_IS_COVERED = "login_s >= covered_from OR login_s <= covered_until"


def propose_matches(
    states: DataFrame,
    crosswalk: DataFrame,
    punches: DataFrame,
    staff: DataFrame,
    lookback_s: int = HOUR_S,
    sample_size: int = 8,
) -> DataFrame:
    """Match each unlinked extension to the unlinked employee who most often punched shortly before its logins.

    ``support`` counts the logins with such a punch at the same site, at most ``lookback_s`` seconds earlier. Ties go
    to the lowest employee ID. ``sample_size`` is the number of logins per extension used to pick an initial
    candidate. The result is exact for any sample size.
    """
    if sample_size < 1:
        raise InputError("at least one login of each extension must be probed")
    login_events = resolve_agents(
        deduplicate_state_events(states).filter(F.col("agent_state") == LOGIN),
        agent_lookup(crosswalk),
    )
    logins = materialize(
        login_events.filter("no_employee")
        .select("agent_code", "site_id", epoch_seconds("started_at").alias("login_s"))
        .withColumn("period", F.floor(F.col("login_s") / lookback_s))
    )
    linked_employees = normalize_crosswalk(crosswalk).select("employee_id").distinct()
    candidates = staff.select("employee_id", "site_id").join(
        linked_employees, "employee_id", "left_anti"
    )
    coverage = materialize(
        _build_coverage_windows(punches, materialize(candidates), lookback_s)
    )
    best_matches = _find_best_matches(
        _rank_logins_by_candidate_count(logins, coverage),
        Lookup.measured(coverage, _SLOT_KEYS),
        sample_size,
    )
    login_counts = logins.groupBy("agent_code").agg(F.count("*").alias("logins"))
    return login_counts.join(best_matches, "agent_code", "left").fillna(
        0, subset=["support"]
    )


def _build_coverage_windows(
    punches: DataFrame, candidates: DataFrame, lookback_s: int
) -> DataFrame:
    """Build one row per candidate and period with the login time ranges covered by their punches.

    A punch covers the rest of its own period and the next period up to the same offset. Two bounds are
    therefore enough: a period is covered from its first punch onward, and until coverage from the previous
    period's last punch expires. Each login joins to a candidate at most once, however many punches match.
    """
    punch_s = epoch_seconds("punched_at")
    period = F.floor(punch_s / lookback_s)
    return (
        Lookup.measured(candidates, ["employee_id"])
        .attach(punches.filter("punched_at IS NOT NULL"), "punched_at", how="inner")
        .select(
            "employee_id",
            "site_id",
            punch_s.alias("second"),
            F.posexplode(F.array(period, period + 1)),
        )
        .groupBy("employee_id", "site_id", F.col("col").alias("period"))
        .agg(
            F.expr("min(IF(pos = 0, second, NULL)) AS covered_from"),
            F.expr(f"max(IF(pos = 1, second + {lookback_s}, NULL)) AS covered_until"),
        )
    )


def _rank_logins_by_candidate_count(
    logins: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Rank each extension's logins by the number of candidates for their site and period, fewest first.

    ``nth`` is the zero-based row index. Logins that match no candidate are dropped.
    """
    slot_stats = coverage.groupBy(*_SLOT_KEYS).agg(
        F.count("*").alias("crowd"),
        F.min("covered_from").alias("covered_from"),
        F.max("covered_until").alias("covered_until"),
    )
    covered_logins = (
        Lookup.measured(materialize(slot_stats), _SLOT_KEYS)
        .attach(logins, "agent_code", "login_s", how="inner")
        .filter(_IS_COVERED)
        .select(*logins.columns, "crowd", F.xxhash64("login_s").alias("draw"))
    )
    return materialize(
        add_row_index(covered_logins, ["agent_code"], ["crowd", "draw"], "nth").drop(
            "crowd", "draw"
        )
    )


def _find_best_matches(
    logins: DataFrame, coverage_by_slot: Lookup, sample_size: int
) -> DataFrame:
    """Find each extension's highest-support candidate, pruning to avoid generating every login-candidate pair.

    The top candidate from the first ``sample_size`` logins sets a lower bound, ``bar``: their support over all logins.
    A candidate who reaches it cannot miss more logins than the initial candidate, so only that many logins plus the
    sample (``screened``) are joined to all candidates in their slot. The remaining logins are checked only against
    candidates who could still win by matching all of them.
    """
    coverage_by_candidate = replace(coverage_by_slot, keys=["employee_id", *_SLOT_KEYS])
    initial_matches = _build_extension_lookup(
        _select_top_candidates(
            _count_support(logins.filter(F.col("nth") < sample_size), coverage_by_slot)
        ).drop("support")
    )
    support_bounds = _build_extension_lookup(
        _count_support(
            initial_matches.attach(logins, "login_s", how="inner"),
            coverage_by_candidate,
        )
        .join(
            logins.groupBy("agent_code").agg(F.count("*").alias("logins")), "agent_code"
        )
        .withColumn("unseen", F.greatest(F.col("support") - sample_size, F.lit(0)))
        .selectExpr(
            "agent_code",
            "employee_id AS leader",
            "support AS bar",
            "unseen",
            "logins - unseen AS screened",
        )
    )
    logins = support_bounds.attach(logins, "login_s", how="inner")
    viable_candidates = _build_extension_lookup(
        support_bounds.attach(
            _count_support(logins.filter("nth < screened"), coverage_by_slot),
            "employee_id",
            how="inner",
        )
        .filter("support + unseen >= bar + int(employee_id > leader)")
        .select(*_PAIR_KEYS, "support")
    )
    remaining_support = _count_support(
        viable_candidates.attach(
            logins.filter("nth >= screened"), "login_s", how="inner"
        ),
        coverage_by_candidate,
    )
    return _select_top_candidates(
        viable_candidates.rows.unionByName(remaining_support)
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("support").alias("support"))
    )


def _build_extension_lookup(df: DataFrame) -> Lookup:
    return Lookup.measured(materialize(df), ["agent_code"])


def _count_support(logins: DataFrame, coverage: Lookup) -> DataFrame:
    candidate_pairs = coverage.attach(
        repartition_fixed(logins, "agent_code", "login_s"),
        "agent_code",
        "login_s",
        how="inner",
    )
    return (
        candidate_pairs.filter(_IS_COVERED)
        .groupBy(*_PAIR_KEYS)
        .agg(F.count("*").alias("support"))
    )


def _select_top_candidates(support_counts: DataFrame) -> DataFrame:
    return support_counts.groupBy("agent_code").agg(
        F.expr("min_by(employee_id, struct(-support, employee_id)) AS employee_id"),
        F.max("support").alias("support"),
    )

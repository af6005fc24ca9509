"""Reports on the agent state log and on extension-to-employee mappings."""

from pyspark.sql import DataFrame, SparkSession

from callfloor.operators.workforce import checks, identity, matching, states
from callfloor.plans.dataset import Dataset


def state_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent state change as an interval ending at the agent's next change."""
    columns = [
        "agent_code",
        "started_at",
        "site_id",
        "agent_state",
        "reason",
        "ended_at",
        "duration_s",
    ]
    return Dataset(spark, data_dir).intervals.select(*columns)


def login_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each agent's sessions from login to logout, with ready, meal and personal time."""
    return states.build_login_sessions(Dataset(spark, data_dir).intervals)


def check_state_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return state changes with an invalid key, agent, state, reason or order, or outside a session or shift."""
    data = Dataset(spark, data_dir)
    return checks.check_state_log(data["agent_states"], data.agents, data.windows)


def calls_while_not_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return calls that started while the state log did not show their agent as ready."""
    data = Dataset(spark, data_dir)
    return states.find_calls_while_not_ready(data.kept_calls, data["agent_states"])


def staffing_vs_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agent ready time to total and abandoned calls per site and half hour, for shift planning."""
    data = Dataset(spark, data_dir)
    return states.compare_staffing_to_demand(data.intervals, data.kept_calls)


def identity_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extension spelling with its employee and row count per source, accounting for every call."""
    data = Dataset(spark, data_dir)
    sources = (data["call_log"], data["agent_states"], data["clock_punches"])
    return identity.compute_identity_coverage(*sources, data["agent_crosswalk"])


def propose_crosswalk_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose an employee for each unlinked extension, based on the clock punches preceding its logins."""
    data = Dataset(spark, data_dir)
    return matching.propose_matches(
        data["agent_states"],
        data["agent_crosswalk"],
        data["clock_punches"],
        data["staff"],
    )


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group linked extensions and employees into connected components to expose stale and reissued extensions."""
    data = Dataset(spark, data_dir)
    return identity.find_identity_clusters(data["agent_crosswalk"], data["staff"])

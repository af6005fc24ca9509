"""Extension-to-employee identity resolution: crosswalk coverage and ambiguous mappings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callfloor.functions.columns import first_matching_label
from callfloor.functions.text import canonical_code, null_to_empty, strip
from callfloor.operators.calls.lookups import agent_lookup
from callfloor.operators.calls.rules import resolve_agents
from callfloor.operators.core.graphs import connected_components
from callfloor.operators.core.joins import Lookup, join_salted, salted, salt_bitmask
from callfloor.sources.scratch import materialize


def compute_identity_coverage(
    raw_calls: DataFrame, states: DataFrame, punches: DataFrame, crosswalk: DataFrame
) -> DataFrame:
    """Return one row per extension ``spelling`` with its employee, ``link`` status and row count per source.

    Punches are counted per employee, so they are reported only on the canonical spelling.
    """
    occurrences = (
        raw_calls.select(
            null_to_empty("agent_raw").alias("spelling"), F.lit("call").alias("source")
        )
        .union(states.select(null_to_empty("agent_code"), F.lit("state")))
        .union(crosswalk.select(canonical_code("agent_code"), F.lit("crosswalk")))
    )
    spelling_counts = materialize(
        occurrences.groupBy("spelling")
        .agg(
            F.expr("count_if(source = 'call') AS call_rows"),
            F.expr("count_if(source = 'state') AS state_rows"),
        )
        .withColumn("agent_code", canonical_code("spelling"))
    )
    resolved = resolve_agents(spelling_counts, agent_lookup(crosswalk), "spelling")
    punch_counts = materialize(
        punches.groupBy("employee_id").agg(F.count("*").alias("punches"))
    )
    link_status = first_matching_label(
        {
            "blank": F.col("agent_code") == "",
            "unknown": F.col("unknown_code"),
            "no_employee": F.col("no_employee"),
            "proposed": F.col("proposed"),
        },
        otherwise="confirmed",
    )
    punch_rows = F.expr(
        "IF(spelling = agent_code AND employee_id <> '', coalesce(punches, 0), NULL) AS punch_rows"
    )
    return (
        Lookup.measured(punch_counts, ["employee_id"])
        .attach(resolved, "spelling")
        .select(
            "spelling",
            "agent_code",
            "employee_id",
            link_status.alias("link"),
            "call_rows",
            "state_rows",
            punch_rows,
        )
    )


def find_identity_clusters(crosswalk: DataFrame, staff: DataFrame) -> DataFrame:
    """Find the connected components of extensions and employees linked by the crosswalk and staff tables.

    Each extension is first mapped to its lowest employee ID, its ``anchor``. Only shared extensions
    create edges between different employees, so the graph to search is much smaller than the inputs.
    """
    agent_code = canonical_code("agent_code")
    employee_id = strip("employee_id")
    link_columns = [
        F.nullif(agent_code, F.lit("")).alias("extension"),
        F.nullif(employee_id, F.lit("")).alias("employee"),
    ]
    links = materialize(
        salted(
            crosswalk.select(*link_columns)
            .union(staff.select(*link_columns))
            .distinct(),
            "employee",
        )
    )
    anchors = (
        links.filter("extension IS NOT NULL")
        .groupBy("extension")
        .agg(F.min("employee").alias("anchor"), salt_bitmask())
    )
    edges = join_salted(links, anchors, ["extension"], "inner").selectExpr(
        "employee AS node", "anchor AS target"
    )
    components = Lookup.measured(
        connected_components(edges).withColumnRenamed("node", "anchor"), ["anchor"]
    )

    employee_nodes = links.filter("employee IS NOT NULL").selectExpr(
        "'employee' AS kind", "employee AS node", "employee AS anchor"
    )
    nodes = employee_nodes.distinct().union(
        anchors.selectExpr("'extension'", "extension", "anchor")
    )
    clustered_nodes = components.attach(nodes, "node").selectExpr(
        "kind",
        "node",
        "coalesce(component, anchor, node) AS cluster_id",
        "anchor IS NOT NULL AS staffed",
    )
    clustered_nodes = materialize(salted(clustered_nodes, "node"))
    cluster_keys = ["cluster_id", "staffed"]
    cluster_sizes = clustered_nodes.groupBy(*cluster_keys).agg(
        F.expr("count_if(kind = 'employee') AS employees"),
        F.expr("count_if(kind = 'extension') AS extensions"),
        salt_bitmask(),
    )
    return join_salted(clustered_nodes, cluster_sizes, cluster_keys).selectExpr(
        "kind",
        "node",
        "cluster_id",
        "employees",
        "extensions",
        "employees > 1 AS ambiguous",
    )

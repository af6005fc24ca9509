"""DuckDB SQL queries for the agent state and identity reports."""

from callfloor.plans.dataset_sql import (
    WITH_CALLS,
    WITH_FACTS,
    WITH_STATES,
    canonicalize_sql,
    strip_sql,
)

STATE_INTERVALS = f"{WITH_STATES} SELECT * EXCLUDE (row_id) FROM intervals"

LOGIN_SESSIONS = f"{WITH_STATES} SELECT * FROM sessions"

CHECK_STATE_LOG = f"""{WITH_FACTS}
SELECT row_id, IF(agent_code = '' OR changed_at IS NULL, 'no_key', 'duplicate_key') AS problem
FROM state_rows ANTI JOIN intervals USING (row_id)
UNION ALL SELECT row_id, 'unknown_agent' FROM intervals ANTI JOIN links USING (agent_code)
UNION ALL SELECT row_id, 'unknown_state' FROM intervals
    WHERE coalesce(agent_state, '') NOT IN ('LOGIN', 'READY', 'NOT_READY', 'LOGOUT')
UNION ALL SELECT row_id, 'no_reason' FROM intervals WHERE agent_state = 'NOT_READY' AND {strip_sql("reason")} = ''
UNION ALL SELECT row_id, 'out_of_order' FROM intervals
    QUALIFY started_at < max(started_at) OVER (PARTITION BY agent_code ORDER BY row_id)
UNION ALL SELECT row_id, 'unclosed_login' FROM intervals JOIN sessions USING (agent_code)
    WHERE started_at = login_at AND NOT closed
UNION ALL SELECT i.row_id, 'outside_session' FROM intervals i
    ASOF LEFT JOIN (FROM intervals WHERE agent_state IN ('LOGIN', 'LOGOUT')) m
        ON i.agent_code = m.agent_code AND i.started_at > m.started_at
    WHERE i.agent_state IS DISTINCT FROM 'LOGIN' AND m.agent_state IS DISTINCT FROM 'LOGIN'
UNION ALL SELECT row_id, 'outside_shift' FROM intervals i JOIN links l USING (agent_code)
    WHERE employee_id <> '' AND NOT EXISTS (
        FROM windows w WHERE w.employee_id = l.employee_id
            AND i.started_at BETWEEN shift_start - INTERVAL 4 HOUR AND shift_end + INTERVAL 4 HOUR
    )"""

CALLS_WHILE_NOT_READY = f"""{WITH_FACTS}
SELECT c.row_id, c.agent_code, c.started_at, agent_state, reason, i.started_at AS state_since
FROM (SELECT row_id, agent_code, started_at FROM clean WHERE started_at IS NOT NULL AND agent_code <> '') c
ASOF LEFT JOIN intervals i ON c.agent_code = i.agent_code AND c.started_at >= i.started_at
WHERE agent_state IS DISTINCT FROM 'READY'"""

STAFFING_VS_DEMAND = f"""{WITH_FACTS},
supply AS (
    SELECT site_id, slot_start, count(DISTINCT agent_code) AS agents,
        sum(date_diff('second', greatest(started_at, slot_start), least(ended_at, slot_start + INTERVAL 30 MINUTE)))
            AS ready
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 30 MINUTE, started_at), ended_at, INTERVAL 30 MINUTE)) AS slot_start
        FROM session_intervals WHERE agent_state = 'READY'
    ) GROUP BY ALL
),
demand AS (
    SELECT site_id, time_bucket(INTERVAL 30 MINUTE, started_at) AS slot_start, count(*) AS offered,
        count(*) FILTER (status = 'ABANDONED') AS lost
    FROM clean WHERE NOT is_transfer_leg AND started_at IS NOT NULL GROUP BY ALL
)
SELECT site_id, slot_start, coalesce(ready, 0)::BIGINT AS ready_s, coalesce(agents, 0) AS ready_agents,
    coalesce(offered, 0) AS calls, coalesce(lost, 0) AS abandoned
FROM supply FULL JOIN demand USING (site_id, slot_start)"""

IDENTITY_COVERAGE = f"""{WITH_CALLS},
spellings AS (
    SELECT spelling, {canonicalize_sql("spelling")} AS code FROM (
        SELECT agent_raw AS spelling FROM delivered UNION SELECT coalesce(agent_code, '') FROM agent_states
        UNION SELECT agent_code FROM links
    )
)
SELECT spelling, code AS agent_code, coalesce(l.employee_id, '') AS employee_id,
    CASE WHEN code = '' THEN 'blank' WHEN l.agent_code IS NULL THEN 'unknown' WHEN l.employee_id = '' THEN 'no_employee'
        WHEN NOT confirmed THEN 'proposed' ELSE 'confirmed' END AS link,
    (SELECT count(*) FROM delivered WHERE agent_raw = spelling) AS call_rows,
    (SELECT count(*) FROM agent_states a WHERE coalesce(a.agent_code, '') = spelling) AS state_rows,
    IF(spelling = code AND l.employee_id <> '',
        (SELECT count(*) FROM clock_punches p WHERE p.employee_id = l.employee_id), NULL) AS punch_rows
FROM spellings LEFT JOIN links l ON l.agent_code = nullif(code, '')"""

PROPOSE_CROSSWALK_MATCHES = f"""{WITH_FACTS},
unlinked AS (
    FROM intervals WHERE agent_state = 'LOGIN'
        AND agent_code NOT IN (SELECT agent_code FROM links WHERE employee_id <> '')
),
best AS (
    SELECT u.agent_code, s.employee_id, count(DISTINCT u.row_id) AS supporting
    FROM unlinked u JOIN staff s USING (site_id) JOIN clock_punches p ON p.employee_id = s.employee_id
    WHERE s.employee_id NOT IN (SELECT employee_id FROM links)
        AND punched_at BETWEEN started_at - INTERVAL 60 MINUTE AND started_at
    GROUP BY u.agent_code, s.employee_id
    QUALIFY row_number() OVER (PARTITION BY u.agent_code ORDER BY supporting DESC, s.employee_id) = 1
)
SELECT agent_code, count(*) AS logins, employee_id, coalesce(supporting, 0) AS support
FROM unlinked LEFT JOIN best USING (agent_code) GROUP BY ALL"""

IDENTITY_CLUSTERS = f"""
WITH RECURSIVE pairs AS (
    SELECT {canonicalize_sql("agent_code")} AS extension, {strip_sql("employee_id")} AS employee
    FROM (SELECT agent_code, employee_id FROM agent_crosswalk UNION SELECT agent_code, employee_id FROM staff)
),
edges (kind, node, other_kind, other) AS (
    SELECT 'extension', extension, 'employee', employee FROM pairs
    UNION SELECT 'employee', employee, 'extension', extension FROM pairs
),
reached (kind, node, other_kind, other) AS (
    SELECT kind, node, kind, node FROM edges WHERE node <> ''
    UNION SELECT r.kind, r.node, e.other_kind, e.other
    FROM reached r JOIN edges e ON e.kind = r.other_kind AND e.node = r.other WHERE e.other <> ''
)
SELECT kind, node, coalesce(min(other) FILTER (other_kind = 'employee'), node) AS cluster_id,
    count(*) FILTER (other_kind = 'employee') AS employees, count(*) FILTER (other_kind = 'extension') AS extensions,
    employees > 1 AS ambiguous
FROM reached GROUP BY kind, node"""

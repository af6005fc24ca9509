"""DuckDB reference queries for the output of each streaming job after it has processed the full source table."""

from callfloor.plans.dataset_sql import (
    WITH_CALLS,
    WITH_SHIFTS,
    WITH_STATES,
    is_not_blank_sql,
    strip_sql,
)

_CALL_DEDUP_KEY = "(call_id, IF(call_id = '', row_id, 0))"

QUEUE_SLOTS = f"""{WITH_CALLS}
SELECT site_id, time_bucket(INTERVAL 30 MINUTE, started_at) AS slot_start, count(DISTINCT {_CALL_DEDUP_KEY}) AS offered,
    count(DISTINCT {_CALL_DEDUP_KEY}) FILTER (status = 'ANSWERED') AS answered,
    count(DISTINCT {_CALL_DEDUP_KEY}) FILTER (status = 'ABANDONED') AS abandoned, 100 * answered < 85 * offered AS alert
FROM parsed WHERE project = 'CS-VT' AND NOT is_transfer_leg AND started_at IS NOT NULL GROUP BY 1, 2"""

COMPLIANCE_ALERTS = f"""{WITH_CALLS}
SELECT agent_code, project, call_date, count(DISTINCT {_CALL_DEDUP_KEY}) AS calls, min(started_at) AS first_at,
    max(started_at) AS last_at
FROM calls WHERE wrong_time OR wrong_weekday GROUP BY ALL"""

TRANSFER_PAIRS = f"""{WITH_CALLS},
usable AS (
    SELECT site_id, call_id, started_at, {strip_sql("parent_call_id")} AS parent FROM parsed WHERE {is_not_blank_sql("call_id")}
)
SELECT DISTINCT l.site_id, l.call_id AS leg_call_id, l.parent AS parent_call_id,
    date_diff('second', p.started_at, l.started_at) AS handover_s
FROM usable l JOIN usable p ON p.site_id = l.site_id AND p.call_id = l.parent
WHERE p.call_id <> l.call_id AND handover_s BETWEEN 0 AND 7200"""

AGENT_STATUS = f"""{WITH_STATES}
SELECT agent_code, site_id, agent_state, reason, changed_at,
    max(IF(agent_state = 'LOGIN', changed_at, NULL)) OVER (PARTITION BY agent_code) AS last_login_at
FROM state_rows
WHERE agent_code <> '' AND changed_at IS NOT NULL AND agent_state IN ('LOGIN', 'READY', 'NOT_READY', 'LOGOUT')
QUALIFY row_number() OVER (PARTITION BY agent_code ORDER BY changed_at DESC, row_id) = 1"""

PUNCHED_SHIFTS = f"""{WITH_SHIFTS}
SELECT employee_id, shift_date, entry_at, exit_at, presence_s, punch_status FROM timesheet WHERE punch_groups > 0"""

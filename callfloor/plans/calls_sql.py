"""DuckDB SQL queries for the call reports."""

from callfloor.plans.dataset_sql import WITH_CALLS, is_not_blank_sql, strip_sql

DAILY_OUTPUT_REPORT = f"""{WITH_CALLS}
SELECT shift_date, project, count(*) FILTER (NOT is_transfer_leg) AS calls,
    count(*) FILTER (is_transfer_leg) AS transfer_legs,
    count(*) FILTER (NOT is_transfer_leg AND status = 'ANSWERED') AS answered,
    count(*) FILTER (NOT is_transfer_leg AND status = 'CONNECTED' AND NOT zero_talk) AS contacted,
    count(*) FILTER (NOT is_transfer_leg AND outcome_l2 = 'Thành công' AND NOT zero_talk) AS successes,
    count(DISTINCT nullif(agent_code, '')) AS agents,
    coalesce(sum(c.talk_s) FILTER (NOT is_stuck_line), 0)::BIGINT AS talk_s,
    avg(c.talk_s + hold_s + acw_s) FILTER (aht_eligible) AS aht_s
FROM clean c WHERE shift_date IS NOT NULL GROUP BY ALL"""

CALL_VOLUME = f"""{WITH_CALLS}
SELECT project, level, coalesce(bucket, '') AS bucket, count(*) AS calls
FROM (
    SELECT project, unnest(['total', 'day', 'hour', 'agent']) AS level,
        unnest(['', call_date::VARCHAR, strftime(started_at, '%H'), agent_code]) AS bucket
    FROM clean WHERE NOT is_transfer_leg
) GROUP BY ALL"""

ANSWER_RATE = f"""{WITH_CALLS}
SELECT site_id, call_date, count(*) AS offered, count(*) FILTER (status = 'ANSWERED') AS answered,
    count(*) FILTER (status = 'ABANDONED') AS abandoned, 100 * answered / offered AS answer_pct,
    CASE WHEN answer_pct >= 90 THEN 'green' WHEN answer_pct >= 85 THEN 'yellow' ELSE 'red' END AS grade
FROM clean WHERE project = 'CS-VT' AND NOT is_transfer_leg AND call_date IS NOT NULL GROUP BY site_id, call_date"""

CLOSE_RATE = f"""{WITH_CALLS}
SELECT agent_code, count(*) AS attempts, count(*) FILTER (status = 'CONNECTED' AND NOT zero_talk) AS contacted,
    count(*) FILTER (outcome_l2 = 'Thành công' AND NOT zero_talk) AS successes,
    100 * successes / nullif(contacted, 0) AS close_pct,
    CASE WHEN close_pct >= 10 THEN 'green' WHEN close_pct >= 7 THEN 'yellow' WHEN close_pct < 7 THEN 'red' END AS grade
FROM clean WHERE project = 'TS-BH' AND NOT is_transfer_leg GROUP BY agent_code"""

AVERAGE_HANDLE_TIME = f"""{WITH_CALLS}
SELECT project, coalesce(agent, '') AS agent_code, handled, handle_s, handle_s / handled AS aht_s,
    CASE project
        WHEN 'TS-BH' THEN CASE WHEN aht_s BETWEEN 170 AND 220 THEN 'green'
            WHEN aht_s < 150 OR aht_s > 260 THEN 'red' ELSE 'yellow' END
        WHEN 'CS-VT' THEN CASE WHEN aht_s <= 360 THEN 'green' WHEN aht_s <= 420 THEN 'yellow' ELSE 'red' END
    END AS grade
FROM (
    SELECT project, agent_code AS agent, count(*) AS handled, sum(talk_s + hold_s + acw_s)::BIGINT AS handle_s
    FROM clean WHERE aht_eligible GROUP BY project, ROLLUP (agent_code)
)"""

OUTCOME_DISTRIBUTION = f"""{WITH_CALLS}
SELECT outcome_l2, mapped, count(*) AS call_rows, 100 * count(*) / (SELECT count(*) FROM call_log) AS share_pct
FROM calls GROUP BY outcome_l2, mapped"""

NOTE_FREQUENCIES = """
SELECT *, rank() OVER (ORDER BY call_rows DESC) AS frequency_rank
FROM (SELECT coalesce(nullif(note, ''), '(trống)') AS note, count(*) AS call_rows FROM call_log GROUP BY 1)"""

RECONCILE_SWITCHBOARD = f"""{WITH_CALLS}
SELECT site_id, call_date, project, coalesce(logged, 0) AS clean_rows, coalesce(legs, 0) AS transfer_legs,
    s.calls AS reported, clean_rows - coalesce(reported, 0) AS difference,
    CASE WHEN reported IS NULL THEN 'not_reported' WHEN difference = 0 THEN 'match'
        WHEN clean_rows = 0 THEN 'not_logged' ELSE 'differs' END AS verdict
FROM (
    SELECT site_id, call_date, project, count(*) AS logged, count(*) FILTER (is_transfer_leg) AS legs
    FROM clean WHERE call_date IS NOT NULL GROUP BY ALL
) FULL JOIN (SELECT DISTINCT * FROM switchboard_totals) s USING (site_id, call_date, project)"""

CHECK_REPORTING_PERIOD = f"""{WITH_CALLS}
SELECT row_id, file_date, started_at, shift_date,
    CASE WHEN shift_date IS NULL THEN 'unreadable' WHEN shift_date < DATE '2025-03-17' THEN 'before'
        WHEN shift_date > DATE '2025-04-06' THEN 'after' END AS problem
FROM clean WHERE problem IS NOT NULL"""

MISSING_CALL_FILES = """
SELECT site_id, file_date, (
    SELECT sum(calls)::BIGINT FROM (SELECT DISTINCT * FROM switchboard_totals) s
    WHERE s.site_id = owed.site_id AND call_date = file_date
) AS reported_calls
FROM (
    SELECT site_id, DATE '2025-03-17' + unnest(range(21))::INT AS file_date
    FROM (SELECT site_id FROM call_log UNION SELECT site_id FROM switchboard_totals)
    EXCEPT SELECT site_id, file_date FROM call_log
) owed"""

LATE_CALL_DELIVERIES = f"""{WITH_CALLS}
SELECT site_id, call_date, count(*) AS calls, count(*) FILTER (file_date > call_date) AS late_calls,
    max(file_date) AS complete_on
FROM clean GROUP BY ALL HAVING late_calls > 0"""

_WITH_ATTEMPTS = f"""{WITH_CALLS},
attempts AS (
    SELECT row_id, customer_id, started_at, status, outcome_l2 FROM clean
    WHERE direction = 'OUT' AND NOT is_transfer_leg AND started_at IS NOT NULL AND {is_not_blank_sql("customer_id")}
)"""

DO_NOT_CALL_BREACHES = f"""{_WITH_ATTEMPTS}
SELECT b.customer_id, blocked_at, count(a.row_id) AS later_calls,
    count(*) FILTER (status = 'CONNECTED') AS later_connected, max(started_at) AS last_breach_at
FROM (SELECT customer_id, min(started_at) AS blocked_at FROM attempts WHERE outcome_l2 = 'Chặn liên hệ' GROUP BY 1) b
LEFT JOIN attempts a ON a.customer_id = b.customer_id AND started_at > blocked_at GROUP BY ALL"""

CALLBACK_FOLLOW_UP = f"""{_WITH_ATTEMPTS}
SELECT p.row_id, p.customer_id, p.started_at, n.row_id AS next_row_id,
    date_diff('second', p.started_at, n.started_at) AS delay_s, n.outcome_l2 AS next_outcome
FROM (FROM attempts WHERE outcome_l2 = 'Đặt lịch gọi') p
ASOF LEFT JOIN (FROM attempts QUALIFY row_id = min(row_id) OVER (PARTITION BY customer_id, started_at)) n
    ON p.customer_id = n.customer_id AND p.started_at < n.started_at"""

_WITH_FIRST_RECORDS = f"""{WITH_CALLS},
firsts AS (
    SELECT row_id, call_id, note, {strip_sql("parent_call_id")} AS parent FROM call_log WHERE call_id <> ''
    QUALIFY row_id = min(row_id) OVER (PARTITION BY call_id)
)"""

CHECK_TRANSFER_PARENTS = f"""{_WITH_FIRST_RECORDS}
SELECT l.row_id, parent_call_id, p.row_id AS parent_row_id,
    CASE WHEN p.row_id IS NULL THEN 'orphan'
        WHEN {strip_sql("nfc_normalize(p.note)")} = 'Chuyển tiếp' THEN 'ok' ELSE 'wrong_note' END AS verdict
FROM (SELECT row_id, {strip_sql("parent_call_id")} AS parent_call_id FROM clean WHERE is_transfer_leg) l
LEFT JOIN firsts p ON p.call_id = l.parent_call_id"""

TRANSFER_CHAINS = f"""{_WITH_FIRST_RECORDS},
reached AS (
    WITH RECURSIVE walk AS (
        SELECT call_id, parent AS stop FROM firsts WHERE parent <> ''
        UNION SELECT w.call_id, f.parent FROM walk w JOIN firsts f ON f.call_id = w.stop WHERE f.parent <> ''
    )
    SELECT w.call_id, count(*) AS stops, bool_or(f.call_id IS NULL) AS broken,
        max(IF(f.parent = '', stop, NULL)) AS root
    FROM walk w LEFT JOIN firsts f ON f.call_id = w.stop GROUP BY w.call_id
)
SELECT call_id, CASE WHEN broken THEN 'orphan' WHEN root IS NULL THEN 'cycle' ELSE 'root' END AS ending,
    root AS root_call_id, IF(root IS NULL, NULL, stops) AS hops
FROM reached"""

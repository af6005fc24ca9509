"""DuckDB SQL queries for the cleaning reports."""

from callfloor.plans.dataset_sql import WITH_CALLS

CLEAN_CALL_LOG = f"""{WITH_CALLS}
SELECT row_id, site_id, file_date, call_id, started_at, call_date, call_hour, direction, project, agent_code,
    employee_id, status, outcome_l1, outcome_l2, talk_s, hold_s, acw_s, wait_s, is_transfer_leg, is_stuck_line,
    aht_eligible, coalesce(array_to_string(tags, ';'), '') AS rule_tags, shift_date
FROM clean"""

REJECT_DUPLICATE_CALLS = f"""{WITH_CALLS}
SELECT r.row_id, r.site_id, r.file_date, r.call_id, r.record_no, r.kept_row_id, r.content <> k.content AS differs
FROM numbered r JOIN numbered k ON k.row_id = r.kept_row_id WHERE r.row_id <> k.row_id"""

NORMALIZE_CALL_TIMES = f"""{WITH_CALLS}
SELECT row_id, started_at, call_date, call_hour, shift_date, was_utc, date_moved, early_morning, crosses_midnight
FROM calls"""

PARSE_CALL_DURATIONS = f"""{WITH_CALLS}
SELECT row_id, wait_s, talk_s, hold_s, acw_s, unreadable, was_negative, zero_talk, is_stuck_line, aht_eligible
FROM parsed"""

RESOLVE_CALL_AGENTS = f"""{WITH_CALLS}
SELECT row_id, agent_code, employee_id, reformatted, proposed, no_employee, unknown_code, missing_agent FROM calls"""

CODE_CALL_OUTCOMES = (
    f"{WITH_CALLS} SELECT row_id, outcome_l1, outcome_l2, mapped FROM calls"
)

OUT_OF_HOURS_CALLS = f"""{WITH_CALLS}
SELECT row_id, project, agent_code, started_at, wrong_time, wrong_weekday FROM clean
WHERE wrong_time OR wrong_weekday"""

VALIDATE_CALLS = f"{WITH_CALLS} SELECT row_id, check_no, check_name FROM violations"

TAGGED_CALL_LISTS = f"""{WITH_CALLS}
SELECT tag, row_id, call_id, started_at, c.agent_code, c.employee_id, coalesce(team, '') AS team
FROM (SELECT *, unnest(tags) AS tag FROM clean) c LEFT JOIN staff s ON s.employee_id = nullif(c.employee_id, '')
WHERE tag IN ('QT-06', 'QT-08:NOI_DE_XUAT', 'QT-08:NGOAI_DS', 'QT-09:GAN_CO', 'QT-10')"""

WITH_FILE_TOTALS = f"""{WITH_CALLS},
file_totals AS (
    SELECT site_id, file_date, count(*) AS raw_rows,
        count(*) FILTER (NOT is_kept) AS rejected_rows,
        count(*) FILTER (is_kept) AS clean_rows,
        count(*) FILTER (is_kept AND is_transfer_leg) AS transfer_legs,
        count(*) FILTER (is_kept AND NOT is_transfer_leg) AS original_calls,
        count(*) FILTER (is_kept AND NOT is_transfer_leg AND project = 'TS-BH') AS sales_calls,
        count(*) FILTER (is_kept AND NOT is_transfer_leg AND project = 'CS-VT') AS support_calls,
        original_calls - sales_calls - support_calls AS other_calls,
        count(*) FILTER (row_id IN (SELECT row_id FROM violations)) AS violation_rows
    FROM parsed GROUP BY site_id, file_date
)"""

CLEANING_CONTROL_TOTALS = f"""{WITH_FILE_TOTALS}
SELECT coalesce(file_date || '_' || site_id, 'TOTAL') AS batch,
    coalesce(sum(COLUMNS(* EXCLUDE (site_id, file_date))), 0)::BIGINT, true AS balanced
FROM file_totals GROUP BY GROUPING SETS ((site_id, file_date), ())"""

RULE_IMPACT_REPORT = f"""{WITH_CALLS},
touched AS (
    SELECT DISTINCT site_id, file_date, row_id, unnest(tags)[:5] AS rule FROM clean
    UNION ALL SELECT site_id, file_date, row_id, 'QT-01' FROM parsed WHERE NOT is_kept
)
SELECT site_id, file_date, rule, count(row_id) AS affected_rows, 'v1' AS rule_version
FROM (SELECT *, printf('QT-%02d', unnest(range(1, 11))) AS rule FROM (SELECT DISTINCT site_id, file_date FROM call_log))
LEFT JOIN touched USING (site_id, file_date, rule) GROUP BY site_id, file_date, rule"""

RULE_DETAIL_REPORT = f"""{WITH_CALLS},
details (site_id, file_date, rule, detail, item) AS (
    SELECT r.site_id, r.file_date, 'QT-01', 'differs', ''
    FROM numbered r JOIN numbered k ON k.row_id = r.kept_row_id WHERE r.content <> k.content
    UNION ALL SELECT site_id, file_date, 'QT-02', 'date_moved', '' FROM clean WHERE date_moved
    UNION ALL SELECT site_id, file_date, 'QT-03', 'project', project FROM clean WHERE is_transfer_leg
    UNION ALL SELECT site_id, file_date, 'QT-04', 'direction', direction FROM clean WHERE zero_talk
    UNION ALL SELECT site_id, file_date, 'QT-05', 'column', 'wait_s' FROM clean WHERE wait < 0
    UNION ALL SELECT site_id, file_date, 'QT-05', 'column', 'talk_s' FROM clean WHERE talk < 0
    UNION ALL SELECT site_id, file_date, 'QT-05', 'column', 'hold_s' FROM clean WHERE hold < 0
    UNION ALL SELECT site_id, file_date, 'QT-05', 'column', 'acw_s' FROM clean WHERE acw < 0
    UNION ALL SELECT site_id, file_date, 'QT-07', 'early_morning', '' FROM clean WHERE early_morning
    UNION ALL SELECT site_id, file_date, 'QT-07', 'crosses_midnight', '' FROM clean WHERE crosses_midnight
    UNION ALL SELECT site_id, file_date, 'QT-08', 'reformatted', '' FROM clean WHERE reformatted
    UNION ALL SELECT site_id, file_date, 'QT-08', 'proposed', agent_code FROM clean WHERE proposed
    UNION ALL SELECT site_id, file_date, 'QT-08', 'no_employee', agent_code FROM clean WHERE no_employee
    UNION ALL SELECT site_id, file_date, 'QT-09', missing_agent, '' FROM clean WHERE missing_agent <> ''
    UNION ALL SELECT site_id, file_date, 'QT-10', 'wrong_weekday', '' FROM clean WHERE wrong_weekday
)
SELECT *, count(*) AS amount FROM details GROUP BY ALL
UNION ALL SELECT site_id, file_date, 'QT-06', 'longest_talk', '', max(talk_s) FROM clean WHERE is_stuck_line
GROUP BY 1, 2"""

VIOLATION_SUMMARY = f"""{WITH_CALLS}
SELECT site_id, file_date, check_name, count(*) AS failed_rows, list(call_id ORDER BY row_id)[:3] AS examples
FROM violations GROUP BY ALL"""

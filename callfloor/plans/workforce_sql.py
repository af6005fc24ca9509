"""DuckDB reference queries for the workforce KPIs."""

from callfloor.plans.dataset_sql import WITH_FACTS

_WITH_RATES = f"""{WITH_FACTS},
units AS (
    SELECT *, unnest(['employee', 'team', 'project']) AS level, unnest([employee_id, team, '']) AS unit FROM facts
),
call_rates AS (
    SELECT level, project, unit, count(*) AS shifts, sum(u.calls)::BIGINT AS calls,
        sum(u.presence_s)::BIGINT AS presence_s, 3600 * sum(u.calls) / nullif(sum(u.presence_s), 0) AS calls_per_hour
    FROM units u WHERE u.presence_s IS NOT NULL GROUP BY ALL
),
sales_rates AS (
    SELECT level, project, unit, sum(u.successes)::BIGINT AS successes, sum(u.presence_s)::BIGINT AS presence_s,
        3600 * sum(u.successes) / nullif(sum(u.presence_s), 0) AS successes_per_hour,
        successes_per_hour < 0.6 AS below_floor
    FROM units u WHERE u.presence_s IS NOT NULL AND project = 'TS-BH' GROUP BY level, project, unit
),
login_rates AS (
    SELECT level, project, unit, count(*) AS shifts, sum(u.login_s)::BIGINT AS login_s,
        sum(u.presence_s)::BIGINT AS presence_s, 100 * sum(u.login_s) / nullif(sum(u.presence_s), 0) AS login_pct
    FROM units u WHERE sessions > 0 AND u.presence_s IS NOT NULL AND u.login_s IS NOT NULL GROUP BY ALL
),
productive_rates AS (
    SELECT level, project, unit, sum(u.productive_s)::BIGINT AS productive_s, sum(u.presence_s)::BIGINT AS presence_s,
        100 * sum(u.productive_s) / nullif(sum(u.presence_s), 0) AS productive_pct
    FROM units u WHERE u.presence_s IS NOT NULL GROUP BY ALL
),
occupancies AS (
    SELECT level, project, unit, sum(u.productive_s)::BIGINT AS productive_s, sum(u.ready_s)::BIGINT AS ready_s,
        100 * sum(u.productive_s) / nullif(sum(u.ready_s), 0) AS occupancy_pct
    FROM units u WHERE sessions > 0 AND u.ready_s IS NOT NULL GROUP BY ALL
),
spans (agent_code, since, until, is_personal) AS (
    SELECT agent_code, login_at, logout_at, false FROM sessions WHERE closed
    UNION ALL SELECT agent_code, started_at, ended_at, true FROM session_intervals
    WHERE agent_state = 'NOT_READY' AND reason = 'Việc riêng'
),
scheduled AS (FROM attended WHERE day_leave <> 'approved' AND login_s IS NOT NULL),
inside AS (
    SELECT employee_id, is_personal,
        date_diff('second', greatest(since, shift_start), least(until, shift_end)) AS seconds
    FROM spans JOIN links USING (agent_code) JOIN scheduled USING (employee_id) WHERE employee_id <> '' AND seconds > 0
),
adherences AS (
    SELECT employee_id, shifts, window_s, coalesce(logged_in, 0)::BIGINT AS logged_in_s,
        coalesce(personal, 0)::BIGINT AS personal_s, 100 * (logged_in_s - personal_s) / window_s AS adherence_pct
    FROM (
        SELECT employee_id, count(*) AS shifts, sum(date_diff('second', shift_start, shift_end))::BIGINT AS window_s
        FROM scheduled GROUP BY ALL
    ) LEFT JOIN (
        SELECT employee_id, sum(seconds) FILTER (NOT is_personal) AS logged_in,
            sum(seconds) FILTER (is_personal) AS personal
        FROM inside GROUP BY ALL
    ) USING (employee_id)
),
employee_rates (employee_id, metric, kpi_value) AS (
    SELECT unit, 'calls_per_hour', calls_per_hour FROM call_rates WHERE level = 'employee'
    UNION ALL SELECT unit, 'successes_per_hour', successes_per_hour FROM sales_rates WHERE level = 'employee'
    UNION ALL SELECT unit, 'login_rate', login_pct FROM login_rates WHERE level = 'employee'
    UNION ALL SELECT unit, 'productive_rate', productive_pct FROM productive_rates WHERE level = 'employee'
    UNION ALL SELECT unit, 'occupancy', occupancy_pct FROM occupancies WHERE level = 'employee'
    UNION ALL SELECT employee_id, 'adherence', adherence_pct FROM adherences
)"""

SHIFT_FACTS = f"""{WITH_FACTS}
SELECT employee_id, shift_date, team, project, paid_s, presence_s, sessions, login_s, ready_s, calls, successes,
    productive_s
FROM facts"""

CALLS_PER_HOUR = f"{_WITH_RATES} SELECT * FROM call_rates"

SUCCESSES_PER_HOUR = f"{_WITH_RATES} SELECT * FROM sales_rates"

LOGIN_RATE = f"{_WITH_RATES} SELECT * FROM login_rates"

PRODUCTIVE_RATE = f"{_WITH_RATES} SELECT * FROM productive_rates"

OCCUPANCY = f"{_WITH_RATES} SELECT * FROM occupancies"

ADHERENCE = f"{_WITH_RATES} SELECT * FROM adherences"

SHRINKAGE = f"""{WITH_FACTS}
SELECT project, team, sum(a.paid_s)::BIGINT AS paid_s, sum(a.ready_s)::BIGINT AS ready_s,
    100 * sum(a.paid_s - a.ready_s) / sum(a.paid_s) AS shrinkage_pct,
    CASE WHEN shrinkage_pct < 0 THEN 'check' WHEN shrinkage_pct <= 12 THEN 'green'
        WHEN shrinkage_pct <= 20 THEN 'yellow' ELSE 'red' END AS grade
FROM attended a WHERE a.ready_s IS NOT NULL GROUP BY project, team"""

PRESENCE_GAP = f"""{WITH_FACTS}
SELECT employee_id, shift_date, presence_s, login_s, presence_s - login_s AS gap_s,
    CASE WHEN gap_s <= 1800 THEN 'green' WHEN gap_s <= 3600 THEN 'yellow' ELSE 'red' END AS grade
FROM attended WHERE presence_s IS NOT NULL AND login_s IS NOT NULL"""

WASTED_HOURS = f"""{WITH_FACTS}
SELECT team, date_trunc('week', shift_date)::DATE AS week_start, count(*) AS shifts,
    sum(greatest(0, presence_s - login_s - 900))::BIGINT AS wasted_s,
    ((wasted_s * 50000 * 100 + 1800) // 3600 * 0.01)::DECIMAL(18, 2) AS cost,
    CASE WHEN wasted_s <= 7200 THEN 'green' WHEN wasted_s <= 18000 THEN 'yellow' ELSE 'red' END AS grade
FROM attended WHERE presence_s IS NOT NULL AND login_s IS NOT NULL GROUP BY 1, 2"""

_WITH_BANDS = f"""{_WITH_RATES},
bands (metric, projects, green_from, green_to, red_below, red_above) AS (
    VALUES ('calls_per_hour', ['TS-BH'], 21, 27, 18, NULL), ('calls_per_hour', ['CS-VT'], 6.5, NULL, 5.5, NULL),
        ('successes_per_hour', ['TS-BH'], 1.1, NULL, 0.8, NULL),
        ('login_rate', ['TS-BH', 'CS-VT'], 95, NULL, 90, NULL), ('adherence', ['TS-BH', 'CS-VT'], 95, NULL, 90, NULL),
        ('productive_rate', ['TS-BH'], 57, NULL, 50, NULL), ('productive_rate', ['CS-VT'], 60, NULL, 55, NULL),
        ('occupancy', ['TS-BH'], 60, 80, 55, 88), ('occupancy', ['CS-VT'], 75, 85, 65, 90)
)"""

_GRADE = """CASE WHEN metric NOT LIKE '%per_hour' AND kpi_value > 100 THEN 'check'
    WHEN kpi_value BETWEEN green_from AND coalesce(green_to, kpi_value) THEN 'green'
    WHEN kpi_value < red_below OR kpi_value > red_above THEN 'red' ELSE 'yellow' END"""

GRADE_KPIS = f"""{_WITH_BANDS}
SELECT employee_id, metric, project, kpi_value, {_GRADE} AS grade, 'v1' AS kpi_version
FROM employee_rates JOIN staff USING (employee_id) JOIN bands b USING (metric)
WHERE kpi_value IS NOT NULL AND list_contains(b.projects, project)"""

GRADE_TEAM_KPIS = f"""{_WITH_BANDS},
team_rates (team, metric, project, kpi_value) AS (
    SELECT unit, 'calls_per_hour', project, calls_per_hour FROM call_rates WHERE level = 'team'
    UNION ALL SELECT unit, 'successes_per_hour', project, successes_per_hour FROM sales_rates WHERE level = 'team'
    UNION ALL SELECT unit, 'login_rate', project, login_pct FROM login_rates WHERE level = 'team'
    UNION ALL SELECT unit, 'productive_rate', project, productive_pct FROM productive_rates WHERE level = 'team'
    UNION ALL SELECT unit, 'occupancy', project, occupancy_pct FROM occupancies WHERE level = 'team'
    UNION ALL SELECT coalesce(team, ''), 'adherence', project, 100 * sum(logged_in_s - personal_s) / sum(window_s)
    FROM adherences JOIN staff USING (employee_id) GROUP BY 1, 3
)
SELECT team, metric, project, kpi_value, {_GRADE} AS grade, 'v1' AS kpi_version
FROM team_rates JOIN bands b USING (metric) WHERE kpi_value IS NOT NULL AND list_contains(b.projects, project)"""

RANK_AGENTS = f"""{_WITH_RATES},
employees AS (
    SELECT e.employee_id, e.project, shifts, kpi_value AS score,
        CASE WHEN e.employee_id IN (SELECT employee_id FROM links WHERE NOT confirmed) THEN 'unconfirmed_match'
            WHEN e.employee_id IN (
                SELECT employee_id FROM clock_punches JOIN staff USING (employee_id) WHERE punched_at::DATE < hire_date
            ) THEN 'before_hire'
            WHEN e.employee_id IN (
                SELECT employee_id FROM employee_rates
                WHERE metric IN ('login_rate', 'productive_rate', 'occupancy') AND kpi_value > 100
            ) THEN 'rate_above_100'
            WHEN shifts < 8 THEN 'few_shifts' END AS unranked_reason
    FROM (
        SELECT employee_id, project, count(*) FILTER (presence_s > 0) AS shifts
        FROM facts WHERE project IN ('TS-BH', 'CS-VT') GROUP BY ALL
    ) e LEFT JOIN employee_rates r
        ON r.employee_id = e.employee_id AND metric = IF(project = 'TS-BH', 'successes_per_hour', 'calls_per_hour')
)
SELECT *, IF(unranked_reason IS NULL, rank() OVER (PARTITION BY project, unranked_reason ORDER BY score DESC), NULL)
    AS project_rank
FROM employees"""

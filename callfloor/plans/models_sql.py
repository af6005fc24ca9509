"""DuckDB reference queries for the model-based reports that can be expressed in SQL."""

from callfloor.plans.dataset_sql import WITH_FACTS, is_not_blank_sql

DETECT_PROXY_PUNCHING = f"""{WITH_FACTS},
touches AS (
    SELECT *, EXISTS (
        FROM intervals JOIN links USING (agent_code)
        WHERE links.employee_id = p.employee_id AND abs(date_diff('second', started_at, punched_at)) <= 600
    ) AS backed
    FROM site_punches p WHERE punched_at IS NOT NULL AND {is_not_blank_sql("employee_id")} AND {is_not_blank_sql("device")}
)
SELECT own.employee_id, helper.employee_id AS helper_id, count(DISTINCT own.punched_at::DATE) AS shared_days,
    count(DISTINCT own.punched_at::DATE) FILTER (helper.backed AND NOT own.backed) AS unbacked_days,
    unbacked_days >= 3 AND 2 * unbacked_days >= shared_days AS suspected
FROM touches own JOIN touches helper USING (site_id, device)
WHERE own.employee_id <> helper.employee_id AND abs(date_diff('second', own.punched_at, helper.punched_at)) <= 30
GROUP BY own.employee_id, helper.employee_id HAVING shared_days >= 3"""

"""DuckDB SQL queries for the attendance reports."""

from callfloor.plans.dataset_sql import WITH_FACTS, WITH_SHIFTS

SHIFT_WINDOWS = f"""{WITH_SHIFTS}
SELECT employee_id, shift_date, shift_code, shift_start, shift_end, break_s, paid_s, half_day, day_leave FROM windows"""

COLLAPSE_DOUBLE_PUNCHES = f"{WITH_SHIFTS} SELECT * FROM punch_groups"

BUILD_TIMESHEET = f"""{WITH_SHIFTS}
SELECT employee_id, shift_date, punch_groups, entry_at, exit_at, presence_s, punch_status FROM timesheet"""

UNATTACHED_PUNCHES = f"{WITH_SHIFTS} SELECT * FROM punch_groups ANTI JOIN attached_groups USING (employee_id, first_at)"

MISSING_PUNCHES = f"""{WITH_SHIFTS}
SELECT employee_id, month, count(*) FILTER (punch_status = 'no_entry') AS no_entry,
    count(*) FILTER (punch_status = 'no_exit') AS no_exit, count(*) > 3 AS over_allowance,
    list(shift_date ORDER BY shift_date)[4] AS exceeded_on
FROM timesheet WHERE punch_status IN ('no_entry', 'no_exit') GROUP BY employee_id, month"""

_WITH_POLICY = f"""{WITH_FACTS},
lateness AS (
    SELECT employee_id, shift_date,
        IF(late_s < 300, 0, late_s // 60) AS late_min, IF(early_s < 300, 0, early_s // 60) AS early_min,
        IF(late_min BETWEEN 5 AND 30, late_min, 0) + IF(early_min BETWEEN 5 AND 30, early_min, 0) AS deducted_min,
        coalesce(late_min > 30 OR early_min > 30, false) AS half_workday
    FROM (
        SELECT *, date_diff('second', shift_start, entry_at) AS late_s,
            date_diff('second', exit_at, shift_end) AS early_s
        FROM timesheet WHERE entry_at IS NOT NULL OR exit_at IS NOT NULL
    )
),
absences AS (
    SELECT employee_id, shift_date,
        CASE day_leave WHEN 'approved' THEN 'excused' WHEN 'pending' THEN 'pending' ELSE 'unexcused' END AS absence,
        IF(half_day, 0.5, 1)::DOUBLE AS days,
        CASE day_leave WHEN 'approved' THEN 'green' WHEN 'pending' THEN 'yellow' ELSE 'red' END AS grade
    FROM attended WHERE punch_status = 'no_punch' AND sessions = 0
),
overtime AS (
    SELECT employee_id, shift_date, date_diff('second', shift_end, exit_at) // 1800 * 30 AS overtime_min,
        least(overtime_min, floor(coalesce(approved_hours, 0) * 2)::BIGINT * 30) AS approved_min,
        least(overtime_min - approved_min, floor(coalesce(pending_hours, 0) * 2)::BIGINT * 30) AS pending_min,
        overtime_min - approved_min - pending_min AS unregistered_min,
        CASE WHEN unregistered_min > 0 THEN 'red' WHEN pending_min > 0 THEN 'yellow' END AS grade
    FROM timesheet LEFT JOIN (
        SELECT employee_id, shift_date, max(req_hours) FILTER (approval = 'Đã duyệt') AS approved_hours,
            max(req_hours) FILTER (approval = 'Chờ duyệt') AS pending_hours
        FROM time_requests WHERE kind = 'OT' AND req_hours > 0 GROUP BY ALL
    ) USING (employee_id, shift_date)
    WHERE exit_at >= shift_end + INTERVAL 30 MINUTE
),
assessed AS (
    FROM attended LEFT JOIN lateness USING (employee_id, shift_date)
    LEFT JOIN absences USING (employee_id, shift_date) LEFT JOIN overtime USING (employee_id, shift_date)
)"""

LATE_AND_EARLY = f"{_WITH_POLICY} SELECT * FROM lateness"

CLASSIFY_ABSENCE = f"{_WITH_POLICY} SELECT * FROM absences"

OVERTIME_MINUTES = f"{_WITH_POLICY} SELECT * FROM overtime"

LATE_COUNTS = f"""{_WITH_POLICY}
SELECT employee_id, month, count(entry_at) AS entries,
    count(*) FILTER (entry_at >= shift_start + INTERVAL 5 MINUTE) AS late_shifts,
    coalesce(sum(a.late_min), 0)::BIGINT AS late_min,
    CASE WHEN late_shifts = 0 THEN 'green' WHEN late_shifts <= 3 THEN 'yellow' ELSE 'red' END AS grade,
    late_shifts > 3 AS loses_bonus
FROM assessed a GROUP BY employee_id, month"""

MONTHLY_ATTENDANCE_CLOSE = f"""{_WITH_POLICY}
SELECT employee_id, month, count(*) AS shifts, coalesce(sum(presence_s), 0)::BIGINT AS presence_s,
    count(*) FILTER (punch_status IN ('no_entry', 'no_exit')) AS missing_punches,
    count(*) FILTER (late_min > 0) AS late_shifts, coalesce(sum(deducted_min), 0)::BIGINT AS deducted_min,
    count(*) FILTER (half_workday) AS half_workdays,
    sum(IF(absence = 'excused', days, 0)) AS excused_days, sum(IF(absence = 'pending', days, 0)) AS pending_days,
    sum(IF(absence = 'unexcused', days, 0)) AS unexcused_days,
    coalesce(sum(approved_min), 0)::BIGINT AS approved_overtime_min, late_shifts <= 3 AS bonus_eligible
FROM assessed GROUP BY employee_id, month"""


def _pay_amount_sql(seconds: str, percent: int) -> str:
    """Build SQL that sums pay for `seconds` at `percent` of the hourly rate in integer arithmetic, rounding half up."""
    return f"((coalesce(sum(({seconds}) * cents), 0) * {percent} + 180000) // 360000 * 0.01)::DECIMAL(18, 2)"


ATTENDANCE_PAY_ADJUSTMENTS = f"""{_WITH_POLICY},
priced AS (
    SELECT *, (
            SELECT IF(hourly_pay > 0, hourly_pay * 100, NULL)::HUGEINT FROM pay_rates p
            WHERE p.employee_id = a.employee_id AND valid_from <= shift_date
            ORDER BY valid_from DESC, row_id DESC LIMIT 1
        ) AS cents,
        IF(punch_status = 'complete', range(
            greatest(entry_at, shift_start), least(exit_at, shift_end + to_minutes(coalesce(approved_min, 0))),
            INTERVAL 1 SECOND), []) AS worked,
        shift_date IN (SELECT holiday_date FROM public_holidays) AS holiday
    FROM assessed a
)
SELECT employee_id, month, count(*) - count(cents) AS unpriced_shifts,
    {_pay_amount_sql("deducted_min * 60 + IF(half_workday, paid_s // 2, 0)", 100)} AS late_deduction,
    {_pay_amount_sql("IF(absence = 'unexcused', paid_s * days, 0)::BIGINT", 100)} AS absence_deduction,
    {_pay_amount_sql("approved_min * 60", 150)} AS overtime_pay,
    {_pay_amount_sql("len(list_filter(worked, lambda moment: hour(moment) NOT BETWEEN 6 AND 21))", 30)} AS night_premium,
    {_pay_amount_sql("IF(holiday, greatest(len(worked) - break_s, 0), 0)", 300)} AS holiday_premium
FROM priced GROUP BY employee_id, month"""

CHECK_PUNCHES = """
SELECT employee_id, punched_at, device, copies,
    employee_id IS NOT NULL AND punched_at IS NOT NULL AND on_any_device > 1 AS duplicate_key,
    punched_at IS NULL AS no_time, s.employee_id IS NULL AS unknown_employee,
    coalesce(device, '') NOT IN ('MCC-01', 'MCC-02') AS unknown_device,
    coalesce(punched_at::DATE < hire_date, false) AS before_hire
FROM (
    SELECT *, count(*) AS copies, sum(count(*)) OVER (PARTITION BY employee_id, punched_at) AS on_any_device
    FROM clock_punches GROUP BY employee_id, punched_at, device
) LEFT JOIN staff s USING (employee_id)
WHERE duplicate_key OR no_time OR unknown_employee OR unknown_device OR before_hire"""

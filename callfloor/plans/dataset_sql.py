"""DuckDB SQL CTEs for the intermediate results shared across reports.

The ``*_sql`` modules provide reference implementations of the reports, written for clarity rather than
scale. Tests compare the Spark results against them. Each source table must be registered as a view of the same name.
"""

_WHITESPACE_PATTERN = r"[\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def strip_sql(expr: str) -> str:
    """Return SQL that trims leading and trailing whitespace, treating null as an empty string."""
    return f"regexp_replace(coalesce({expr}, ''), '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def canonicalize_sql(expr: str) -> str:
    """Return SQL that removes all whitespace and converts to uppercase, treating null as an empty string."""
    return (
        f"upper(regexp_replace(coalesce({expr}, ''), '{_WHITESPACE_PATTERN}', '', 'g'))"
    )


def is_not_blank_sql(expr: str) -> str:
    """Return a SQL predicate that is true when the value contains a non-whitespace character."""
    return f"({strip_sql(expr)} <> '')"


def _parse_seconds_sql(expr: str) -> str:
    numeric_expr = f"try_cast({strip_sql(expr)} AS DOUBLE)"
    return rf"""CASE WHEN regexp_full_match({strip_sql(expr)}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND abs({numeric_expr}) < 1e9 AND {numeric_expr} = floor({numeric_expr}) THEN try_cast({numeric_expr} AS BIGINT) END"""


def _note_key_sql(note: str) -> str:
    return f"coalesce(nullif({strip_sql(f'nfc_normalize({note})')}, '(trống)'), '')"


_CALLS_CTES = rf"""
delivered AS (
    SELECT row_id, site_id, file_date, coalesce(COLUMNS(* EXCLUDE (row_id, site_id, file_date)), '') FROM call_log
),
numbered AS (
    SELECT *,
        [started_raw, direction, agent_raw, queue, project, customer_id, wait_s, talk_s, hold_s, acw_s,
            status, note, parent_call_id] AS content,
        1 + row_number() OVER (PARTITION BY site_id, file_date ORDER BY row_id) AS record_no,
        IF(call_id = '', row_id, min(row_id) OVER (PARTITION BY site_id, file_date, call_id)) AS kept_row_id,
        {strip_sql("started_raw")} AS start_text
    FROM delivered
),
readings AS (
    SELECT * EXCLUDE (wait_s, talk_s, hold_s, acw_s),
        row_id = kept_row_id AS is_kept,
        CASE WHEN regexp_full_match(start_text,
                '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:\d\d|T([01]\d|2[0-3]):\d\d:\d\dZ)')
            THEN try_strptime(replace(start_text[:19], 'T', ' '), '%Y-%m-%d %H:%M:%S') END AS written_at,
        {_parse_seconds_sql("wait_s")} AS wait, {_parse_seconds_sql("talk_s")} AS talk,
        {_parse_seconds_sql("hold_s")} AS hold, {_parse_seconds_sql("acw_s")} AS acw,
        {canonicalize_sql("agent_raw")} AS agent_code,
        {is_not_blank_sql("parent_call_id")} AS is_transfer_leg,
        {_note_key_sql("note")} AS note_key,
        status IN ('ANSWERED', 'CONNECTED') AS connected
    FROM numbered
),
parsed AS (
    SELECT *,
        written_at IS NOT NULL AND start_text LIKE '%Z' AS was_utc,
        IF(was_utc, written_at + INTERVAL 7 HOUR, written_at) AS started_at,
        started_at::DATE AS call_date,
        hour(started_at)::INT AS call_hour,
        coalesce(call_date <> written_at::DATE, false) AS date_moved,
        coalesce((started_at + to_seconds(wait + talk + hold))::DATE <> call_date, false) AS crosses_midnight,
        IF(wait < 0, 0, wait) AS wait_s, IF(talk < 0, 0, talk) AS talk_s,
        IF(hold < 0, 0, hold) AS hold_s, IF(acw < 0, 0, acw) AS acw_s,
        wait + talk + hold + acw IS NULL AS unreadable,
        coalesce(wait < 0 OR talk < 0 OR hold < 0 OR acw < 0, false) AS was_negative,
        coalesce(connected AND talk = 0, false) AS zero_talk,
        coalesce(talk > 7200, false) AS is_stuck_line,
        connected AND NOT unreadable AND talk BETWEEN 1 AND 7200 AND agent_code <> '' AS aht_eligible
    FROM readings
),
links AS (
    SELECT {canonicalize_sql("agent_code")} AS agent_code, {strip_sql("employee_id")} AS employee_id,
        {strip_sql("match_status")} = 'Khớp' AS confirmed
    FROM agent_crosswalk
),
opening AS (
    SELECT project,
        regexp_extract(open_hours, '(\d+:\d\d) *[-–] *(\d+:\d\d)', ['opens', 'closes']) AS hours,
        regexp_extract(open_hours, 'T(\d) *[-–] *T(\d)', ['first', 'last']) AS days
    FROM projects
),
outcomes AS (
    SELECT {_note_key_sql("note")} AS note_key, {strip_sql("status")} AS status, {strip_sql("outcome_l2")} AS code
    FROM outcome_map
),
calls AS (
    SELECT p.*,
        coalesce(started_at::TIME < cutoff, false) AS early_morning,
        call_date - early_morning::INT AS shift_date,
        coalesce(l.employee_id, '') AS employee_id,
        agent_raw <> '' AND agent_raw <> p.agent_code AS reformatted,
        coalesce(l.employee_id <> '' AND NOT confirmed, false) AS proposed,
        p.agent_code <> '' AND coalesce(l.employee_id, '') = '' AS no_employee,
        p.agent_code <> '' AND l.agent_code IS NULL AS unknown_code,
        CASE WHEN p.agent_code <> '' THEN '' WHEN p.status = 'ABANDONED' THEN 'HOP_LE' ELSE 'GAN_CO' END
            AS missing_agent,
        o.project IS NOT NULL AS known_project,
        direction = 'OUT' AND started_at IS NOT NULL AND coalesce(hours.opens, '') <> '' AS restricted,
        restricted AND (started_at::TIME < try_cast(hours.opens AS TIME)
            OR started_at::TIME >= try_cast(hours.closes AS TIME)) AS wrong_time,
        restricted AND coalesce(isodow(started_at) + 1
            NOT BETWEEN try_cast(days.first AS INT) AND try_cast(days.last AS INT), false) AS wrong_weekday,
        CASE WHEN p.status = 'CONNECTED' THEN 'Liên hệ được'
            WHEN p.status IN ('NO_ANSWER', 'BUSY', 'FAILED') THEN 'Không liên hệ được'
            WHEN p.status = 'ANSWERED' THEN 'Được nghe'
            WHEN p.status = 'ABANDONED' THEN 'Bỏ máy' ELSE '' END AS outcome_l1,
        coalesce(code, 'Chưa xác định') AS outcome_l2,
        code IS NOT NULL AS mapped
    FROM parsed p
    LEFT JOIN (FROM links WHERE agent_code <> '') l ON l.agent_code = p.agent_code
    LEFT JOIN opening o ON o.project = p.project
    LEFT JOIN outcomes m ON m.note_key = p.note_key AND m.status = p.status
    JOIN (SELECT max(end_time::TIME) AS cutoff FROM shift_catalog WHERE overnight = 'Có') ON true
),
checked AS (
    SELECT *, [
        IF(NOT regexp_full_match(call_id, 'CG\p{{Nd}}{{6,}}'), 'ma_cuoc_goi_sai_mau', NULL),
        IF(started_at IS NULL, 'thoi_diem_sai_dinh_dang', NULL),
        IF(direction NOT IN ('IN', 'OUT'), 'huong_la', NULL),
        IF(direction = 'IN' AND NOT (queue = 'IB-CSKH' AND project = 'CS-VT')
            OR direction = 'OUT' AND NOT (queue = 'OB-BAOHIEM' AND project = 'TS-BH'),
            'huong_hang_doi_du_an_khong_khop', NULL),
        IF(NOT known_project, 'du_an_la', NULL),
        IF(direction = 'IN' AND status NOT IN ('ANSWERED', 'ABANDONED')
            OR direction = 'OUT' AND status NOT IN ('CONNECTED', 'NO_ANSWER', 'BUSY', 'FAILED'),
            'trang_thai_khong_thuoc_huong', NULL),
        IF(NOT regexp_full_match(customer_id, 'KH\p{{Nd}}{{5,}}'), 'ma_khach_hang_sai_mau', NULL),
        IF(unreadable, 'thoi_luong_khong_phai_so_nguyen', NULL),
        IF(wait = 0, 'thoi_gian_cho_bang_0', NULL),
        IF(NOT connected AND (talk > 0 OR hold > 0), 'dam_giu_khi_khong_ket_noi', NULL),
        IF(unknown_code, 'ma_agent_la', NULL),
        IF(NOT mapped, 'ghi_chu_chua_co_mapping', NULL)
    ] AS checks
    FROM calls WHERE is_kept
),
clean AS (
    SELECT *,
        list_filter([
            IF(was_utc, 'QT-02', NULL), IF(is_transfer_leg, 'QT-03', NULL), IF(zero_talk, 'QT-04', NULL),
            IF(was_negative, 'QT-05', NULL), IF(is_stuck_line, 'QT-06', NULL),
            IF(early_morning OR crosses_midnight, 'QT-07', NULL), IF(reformatted, 'QT-08:DINH_DANG', NULL),
            IF(proposed, 'QT-08:NOI_DE_XUAT', NULL), IF(no_employee, 'QT-08:NGOAI_DS', NULL),
            'QT-09:' || nullif(missing_agent, ''), IF(wrong_time OR wrong_weekday, 'QT-10', NULL)
        ] || list_transform(checks, lambda name: 'CHUA-CO-QT:' || name), lambda tag: tag IS NOT NULL) AS tags
    FROM checked
),
violations AS (
    FROM (SELECT *, unnest(checks) AS check_name, generate_subscripts(checks, 1)::INT AS check_no FROM checked)
    WHERE check_name IS NOT NULL
)"""

_SHIFTS_CTES = f"""
rostered AS (
    SELECT DISTINCT r.employee_id, r.shift_date, shift_code,
        r.shift_date + start_time::TIME AS full_start,
        r.shift_date + (overnight = 'Có')::INT + end_time::TIME AS full_end,
        break_min::BIGINT * 60 AS full_break_s,
        coalesce((SELECT list(kind || '/' || approval ORDER BY kind, approval) FROM time_requests q
            WHERE q.employee_id = r.employee_id AND q.shift_date = r.shift_date AND kind || approval IS NOT NULL),
            []) AS requests
    FROM roster r JOIN shift_catalog USING (shift_code)
),
windows AS (
    SELECT employee_id, shift_date, shift_code,
        date_diff('second', full_start, full_end) - full_break_s AS paid_s,
        'PHEP_NUA_NGAY_SANG/Đã duyệt' IN requests AS starts_late,
        NOT starts_late AND 'PHEP_NUA_NGAY_CHIEU/Đã duyệt' IN requests AS ends_early,
        IF(starts_late, full_end - to_seconds(paid_s // 2), full_start) AS shift_start,
        IF(ends_early, full_start + to_seconds(paid_s // 2), full_end) AS shift_end,
        starts_late OR ends_early AS half_day,
        IF(half_day, 0, full_break_s) AS break_s,
        CASE WHEN 'PHEP_NGAY/Đã duyệt' IN requests THEN 'approved'
            WHEN 'PHEP_NGAY/Chờ duyệt' IN requests THEN 'pending' ELSE 'none' END AS day_leave
    FROM rostered
),
punch_times AS (
    SELECT employee_id, punched_at,
        punched_at >= lag(punched_at) OVER (PARTITION BY employee_id ORDER BY punched_at) + INTERVAL 300 SECOND
            AS is_new
    FROM (SELECT DISTINCT employee_id, punched_at FROM clock_punches)
    WHERE {is_not_blank_sql("employee_id")} AND punched_at IS NOT NULL
),
punch_groups AS (
    SELECT employee_id, min(punched_at) AS first_at, max(punched_at) AS last_at, count(*) AS punches
    FROM (
        SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY employee_id ORDER BY punched_at) AS nth FROM punch_times
    )
    GROUP BY employee_id, nth
),
attached_groups AS (
    SELECT g.*, shift_date,
        greatest(0, date_diff('second', first_at, shift_start), date_diff('second', shift_end, first_at)) AS distance
    FROM punch_groups g JOIN windows USING (employee_id)
    WHERE distance <= 14400
    QUALIFY row_number() OVER (PARTITION BY employee_id, first_at ORDER BY distance, shift_date) = 1
),
timesheet AS (
    SELECT w.*, coalesce(groups, 0) AS punch_groups,
        CASE WHEN groups IS NULL THEN 'no_punch' WHEN groups > 1 THEN 'complete'
            WHEN abs(date_diff('second', first_at, shift_start)) <= abs(date_diff('second', first_at, shift_end))
            THEN 'no_exit' ELSE 'no_entry' END AS punch_status,
        IF(punch_status IN ('complete', 'no_exit'), first_at, NULL) AS entry_at,
        IF(punch_status IN ('complete', 'no_entry'), last_at, NULL) AS exit_at,
        IF(groups > 1, greatest(0, date_diff('second', first_at, last_at) - break_s), NULL) AS presence_s,
        strftime(shift_date, '%Y-%m') AS month
    FROM windows w LEFT JOIN (
        SELECT employee_id, shift_date, count(*) AS groups, min(first_at) AS first_at, max(last_at) AS last_at
        FROM attached_groups GROUP BY ALL
    ) USING (employee_id, shift_date)
)"""

_STATES_CTES = f"""
state_rows AS (SELECT * REPLACE ({canonicalize_sql("agent_code")} AS agent_code) FROM agent_states),
intervals AS (
    SELECT row_id, agent_code, changed_at AS started_at, site_id, agent_state, reason,
        lead(changed_at) OVER (PARTITION BY agent_code ORDER BY changed_at) AS ended_at,
        date_diff('second', changed_at, ended_at) AS duration_s
    FROM (
        FROM state_rows WHERE agent_code <> '' AND changed_at IS NOT NULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY agent_code, changed_at)
    )
),
logins AS (
    SELECT agent_code, started_at AS login_at,
        IF(lead(agent_state) OVER by_time = 'LOGOUT', lead(started_at) OVER by_time, NULL) AS logout_at
    FROM intervals WHERE agent_state IN ('LOGIN', 'LOGOUT')
    WINDOW by_time AS (PARTITION BY agent_code ORDER BY started_at)
    QUALIFY agent_state = 'LOGIN'
),
session_intervals AS (
    SELECT i.*, login_at FROM intervals i JOIN logins l
        ON l.agent_code = i.agent_code AND started_at >= login_at AND started_at < logout_at
),
sessions AS (
    SELECT agent_code, login_at, logout_at, logout_at IS NOT NULL AS closed,
        date_diff('second', login_at, logout_at) AS session_s, ready_s, meal_s, personal_s
    FROM logins LEFT JOIN (
        SELECT agent_code, login_at,
            sum(IF(agent_state = 'READY', duration_s, 0))::BIGINT AS ready_s,
            sum(IF(agent_state = 'NOT_READY' AND reason = 'Nghỉ giữa ca', duration_s, 0))::BIGINT AS meal_s,
            sum(IF(agent_state = 'NOT_READY' AND reason = 'Việc riêng', duration_s, 0))::BIGINT AS personal_s
        FROM session_intervals GROUP BY ALL
    ) USING (agent_code, login_at)
)"""

_FACTS_CTES = """
attached_sessions AS (
    SELECT s.*, employee_id, shift_date,
        greatest(0, date_diff('second', login_at, shift_start), date_diff('second', shift_end, login_at)) AS distance
    FROM sessions s JOIN links USING (agent_code) JOIN windows USING (employee_id)
    WHERE employee_id <> '' AND distance <= 14400
    QUALIFY row_number() OVER (PARTITION BY agent_code, login_at ORDER BY distance, shift_date) = 1
),
attended AS (
    SELECT t.*, coalesce(team, '') AS team, coalesce(project, '') AS project, coalesce(logins, 0) AS sessions,
        IF(any_open, NULL, coalesce(login, 0))::BIGINT AS login_s,
        IF(any_open, NULL, coalesce(ready, 0))::BIGINT AS ready_s
    FROM timesheet t LEFT JOIN staff USING (employee_id) LEFT JOIN (
        SELECT employee_id, shift_date, count(*) AS logins, bool_or(NOT closed) AS any_open,
            sum(session_s - meal_s) AS login, sum(ready_s) AS ready
        FROM attached_sessions GROUP BY ALL
    ) USING (employee_id, shift_date)
),
facts AS (
    SELECT a.*, coalesce(handled, 0) AS calls, coalesce(sold, 0) AS successes,
        coalesce(worked, 0)::BIGINT AS productive_s
    FROM attended a LEFT JOIN (
        SELECT employee_id, shift_date, count(*) FILTER (NOT is_transfer_leg) AS handled,
            count(*) FILTER (NOT is_transfer_leg AND outcome_l2 = 'Thành công' AND NOT zero_talk) AS sold,
            sum(talk_s + hold_s + acw_s) FILTER (NOT unreadable AND NOT is_stuck_line) AS worked
        FROM clean WHERE employee_id <> '' GROUP BY ALL
    ) USING (employee_id, shift_date)
)"""

# WITH clauses that prefix each report query. Append a SELECT, or a comma followed by more CTEs.
WITH_CALLS = f"WITH {_CALLS_CTES}"
WITH_SHIFTS = f"WITH {_SHIFTS_CTES}"
WITH_STATES = f"WITH {_STATES_CTES}"
WITH_FACTS = f"WITH {_CALLS_CTES}, {_SHIFTS_CTES}, {_STATES_CTES}, {_FACTS_CTES}"

"""DuckDB reference queries for tokenization and pseudonymization.

Text redaction is omitted because DuckDB regular expressions do not support lookbehind.
"""

from callfloor.plans.dataset_sql import canonicalize_sql, is_not_blank_sql
from callfloor.plans.privacy import DEMO_SECRET


def identity_key_sql(expr: str) -> str:
    """Return SQL that normalizes an identifier for comparison, mapping blank values to null."""
    return f"nullif({canonicalize_sql(f'nfc_normalize({expr})')}, '')"


def _token_sql(prefix: str, key: str) -> str:
    padded_secret = DEMO_SECRET.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        f"unhex('{bytes(byte ^ pad for byte in padded_secret).hex()}')"
        for pad in (0x36, 0x5C)
    )
    return f"{prefix} || '_' || sha256({outer_key} || unhex(sha256({inner_key} || encode({prefix} || '|' || {key}))))[:10]"


PSEUDONYMIZE_CUSTOMERS = f"""
WITH keyed AS (SELECT *, {identity_key_sql("customer_id")} AS id_key FROM call_log),
numbers AS (SELECT id_key, rank() OVER (ORDER BY min(row_id)) AS n FROM keyed WHERE id_key IS NOT NULL GROUP BY id_key)
SELECT row_id, coalesce(printf('KH_%03d', n), customer_id) AS customer_alias
FROM keyed LEFT JOIN numbers USING (id_key)"""

TOKENIZE_IDENTIFIERS = f"""
WITH identifiers (prefix, cell) AS (
    SELECT 'KH', customer_id FROM call_log UNION ALL SELECT 'EXT', agent_raw FROM call_log
    UNION ALL SELECT 'EXT', agent_code FROM agent_states UNION ALL SELECT 'EXT', agent_code FROM staff
    UNION ALL SELECT 'NV', employee_id FROM staff UNION ALL SELECT 'NV', employee_id FROM clock_punches
),
keys AS (
    SELECT prefix, {identity_key_sql("cell")} AS id_key, count(*) AS cells
    FROM identifiers WHERE {is_not_blank_sql("cell")} GROUP BY ALL
)
SELECT prefix, id_key, {_token_sql("prefix", "id_key")} AS token, cells, count(*) OVER (PARTITION BY token) > 1 AS collides
FROM keys"""

ANONYMIZED_ACTIVITY_JOIN = f"""
WITH links AS (
    SELECT DISTINCT {identity_key_sql("employee_id")} AS employee, {identity_key_sql("agent_code")} AS extension
    FROM agent_crosswalk
),
calls AS (
    SELECT employee, {identity_key_sql("customer_id")} AS customer
    FROM call_log JOIN links ON extension = {identity_key_sql("agent_raw")}
),
states AS (SELECT employee FROM agent_states JOIN links ON extension = {identity_key_sql("agent_code")}),
punches AS (SELECT {identity_key_sql("employee_id")} AS employee FROM clock_punches)
SELECT {_token_sql("'NV'", "e.employee")} AS employee_token, extensions,
    (SELECT count(*) FROM calls WHERE employee = e.employee) AS call_rows,
    (SELECT count(DISTINCT customer) FROM calls WHERE employee = e.employee) AS customers,
    (SELECT count(*) FROM states WHERE employee = e.employee) AS state_rows,
    (SELECT count(*) FROM punches WHERE employee = e.employee) AS punch_rows
FROM (SELECT employee, count(extension) AS extensions FROM links WHERE employee IS NOT NULL GROUP BY ALL) e"""

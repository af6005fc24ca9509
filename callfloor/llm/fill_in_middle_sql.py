"""The fill-in-the-middle report in DuckDB SQL, using plain strings instead of piece tables."""

INFILLED_DOCUMENTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS content, sha256(concat('42:', doc_id)) AS digest,
        regexp_extract_all(content, '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') AS units
    FROM documents
), drawn AS (
    SELECT *, len(units) AS n, [('0x' || substr(digest, 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS draws FROM split
), cut AS (
    SELECT *,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN content = '' OR regexp_matches(content, '<[PSM]>') OR draws[3] % 100 >= 50 THEN 'plain'
             WHEN draws[4] % 100 < 80 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
), parts AS (
    SELECT *,
        coalesce(array_to_string(units[1:low], ''), '') AS prefix,
        coalesce(array_to_string(units[low + 1:high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1:n], ''), '') AS suffix
    FROM cut
)
SELECT doc_id, n, form,
    CASE WHEN form <> 'plain' THEN length(prefix) END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN length(middle) END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN concat('<P>', prefix, '<S>', suffix, '<M>', middle)
        WHEN 'spm' THEN concat('<S>', suffix, '<P>', prefix, '<M>', middle)
        ELSE content END) AS output_sha256,
    sha256(content) AS restored_sha256
FROM parts
"""

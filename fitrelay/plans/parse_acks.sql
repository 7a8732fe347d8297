-- Per-key outcomes of accepted receiver answers (2xx, valid JSON, result list is an array).
WITH answers AS (
    SELECT DISTINCT execution_id, received_at, status_code, body FROM receiver_responses
),
accepted AS (
    SELECT execution_id, CASE WHEN body IS NULL OR body = '' THEN '{}' ELSE body END AS doc
    FROM answers
    WHERE status_code BETWEEN 200 AND 299
),
lists AS (
    SELECT execution_id, json_extract(doc, '$.saveResultList[*]') AS entries
    FROM accepted
    WHERE json_valid(doc) AND json_type(doc, '$.saveResultList') = 'ARRAY'
),
entries AS (
    SELECT execution_id, CAST(i - 1 AS INTEGER) AS entry_index, entries[i] AS e
    FROM lists, range(1, len(entries) + 1) r(i)
)
SELECT execution_id, entry_index,
       json_extract_string(e, '$.taxIdCode') AS tax_id_code,
       coalesce(json_type(e, '$.success') IN ('BOOLEAN', 'VARCHAR')
                AND json_extract_string(e, '$.success') = 'true', false) AS succeeded
FROM entries
WHERE json_extract_string(e, '$.taxIdCode') IS NOT NULL AND json_extract_string(e, '$.taxIdCode') <> ''

-- Verdict per distinct receiver answer.
WITH answers AS (
    SELECT DISTINCT execution_id, received_at, status_code, body FROM receiver_responses
)
SELECT execution_id, received_at, status_code,
    CASE WHEN status_code NOT BETWEEN 200 AND 299 THEN 'http_error'
         WHEN body IS NOT NULL AND body <> '' AND NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(CASE WHEN body IS NULL OR body = '' THEN '{}' ELSE body END, '$.saveResultList')
              IS DISTINCT FROM 'ARRAY' THEN 'missing_list'
         ELSE 'ok' END AS verdict
FROM answers

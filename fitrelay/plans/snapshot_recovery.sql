-- Row fingerprints that each company's receiver took, with the attempts that it needed.
WITH taken AS (
    SELECT DISTINCT d.id AS delivery_id, json_extract_string(entry, '$.taxIdCode') AS fiscal_code
    FROM (
        SELECT id, unnest(json_extract(body, '$.saveResultList[*]')) AS entry
        FROM (SELECT * FROM sync_deliveries WHERE status_code BETWEEN 200 AND 299 AND json_valid(body))
        WHERE json_type(body, '$.saveResultList') = 'ARRAY'
    ) d
    WHERE json_type(entry, '$.success') IN ('BOOLEAN', 'VARCHAR') AND json_extract_string(entry, '$.success') = 'true'
      AND json_extract_string(entry, '$.taxIdCode') <> ''
),
attempts AS (
    SELECT d.company_id, r.row_hash, d.sent_at, d.id, bool_or(t.delivery_id IS NOT NULL) AS taken
    FROM sync_delivery_rows r JOIN sync_deliveries d ON d.id = r.delivery_id
    LEFT JOIN taken t ON t.delivery_id = r.delivery_id AND t.fiscal_code = r.fiscal_code
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY company_id, row_hash ORDER BY sent_at, id) AS attempt FROM attempts
)
SELECT company_id, row_hash,
       (SELECT min(sent_at) FROM attempts a WHERE a.company_id = n.company_id AND a.row_hash = n.row_hash) AS first_sent_at,
       arg_min(sent_at, attempt) AS acknowledged_at, min(attempt) AS attempts
FROM numbered n WHERE taken GROUP BY company_id, row_hash

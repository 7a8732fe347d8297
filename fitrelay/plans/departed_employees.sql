-- Fiscal codes that a company's receiver took and that its present fitness report lacks.
WITH taken AS (
    SELECT d.company_id, r.fiscal_code, d.sent_at
    FROM sync_deliveries d JOIN sync_delivery_rows r ON r.delivery_id = d.id
    WHERE d.status_code BETWEEN 200 AND 299 AND r.fiscal_code <> '' AND json_valid(d.body)
      AND json_type(CASE WHEN json_valid(d.body) THEN d.body END, '$.saveResultList') = 'ARRAY'
      AND len(list_filter(json_extract(CASE WHEN json_valid(d.body) THEN d.body END, '$.saveResultList[*]'), lambda entry:
          json_extract_string(entry, '$.taxIdCode') = r.fiscal_code AND json_extract_string(entry, '$.success') = 'true'
          AND json_type(entry, '$.success') IN ('BOOLEAN', 'VARCHAR'))) > 0
)
SELECT company_id, fiscal_code, max(sent_at) AS last_taken_at
FROM taken ANTI JOIN {fitness_report_all_tenants} r USING (company_id, fiscal_code)
GROUP BY company_id, fiscal_code

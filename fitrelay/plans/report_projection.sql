-- Plain report columns of each chosen exam of company 189 (no lookups, lists or backfill).
WITH chosen AS (
    SELECT * FROM (
        SELECT e.*, a.patient_id, a.office_id, a.end_date AS contract_end,
               row_number() OVER (PARTITION BY a.patient_id ORDER BY e.start_date DESC, e.id DESC) AS rn
        FROM examinations e
        JOIN assumptions a ON a.id = e.assumption_id
        JOIN offices o ON o.id = a.office_id
        WHERE o.company_id = 189 AND e.deleted_at IS NULL AND e.no_show = 0
          AND e.result IS NOT NULL AND e.result <> '' AND e.release_date IS NOT NULL
    ) WHERE rn = 1 AND contract_end IS NULL
)
SELECT c.patient_id, p.surname AS last_name, p.name AS first_name, p.fiscal_code,
       c.description AS tipologia, c.result, c.prescription_to_company AS prescriptions,
       CAST(NULL AS VARCHAR) AS immuno_judgement, CAST(NULL AS VARCHAR) AS immuno_expiration,
       CAST(try_strptime(c.transmission_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE) AS transmission_to_worker,
       CAST(try_strptime(c.transmission_date, ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE) AS transmission_to_employer,
       co.business_name AS company_name, o.name AS office_location
FROM chosen c
JOIN patients p ON p.id = c.patient_id
LEFT JOIN offices o ON o.id = c.office_id
LEFT JOIN companies co ON co.id = o.company_id

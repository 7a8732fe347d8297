-- For each date that company 189's report takes from an earlier exam, that exam.
WITH dates AS (
    SELECT e.id, e.start_date, e.no_show, a.patient_id, o.company_id, column_name,
           nullif(nullif(day, '0000-00-00'), '0000-00-00 00:00:00') AS day
    FROM examinations e
    JOIN assumptions a ON a.id = e.assumption_id
    LEFT JOIN offices o ON o.id = a.office_id,
    LATERAL (SELECT unnest(['expiration_date', 'transmission_date', 'result_file_date']) AS column_name,
                    unnest([e.expiration_date, e.transmission_date, e.result_file_date]) AS day)
),
sources AS (
    SELECT patient_id, column_name, start_date AS visited, max(id) AS id, arg_max_null(company_id, id) AS company_id
    FROM dates WHERE no_show = 0 AND day IS NOT NULL GROUP BY ALL
)
SELECT d.patient_id, d.column_name, s.id AS source_examination_id, s.company_id IS DISTINCT FROM 189 AS other_company
FROM {latest_valid_exam} v JOIN dates d ON d.id = v.examination_id AND d.day IS NULL
ASOF JOIN sources s ON s.patient_id = d.patient_id AND s.column_name = d.column_name AND d.start_date > s.visited

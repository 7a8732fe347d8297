-- Rows the risk-by-test join produces per employee of company 189 before collapsing.
WITH latest AS (
    SELECT * FROM (
        SELECT a.patient_id, e.id AS examination_id, a.duty_id, a.end_date,
               row_number() OVER (PARTITION BY a.patient_id ORDER BY e.start_date DESC, e.id DESC) AS rn
        FROM examinations e
        JOIN assumptions a ON a.id = e.assumption_id
        JOIN offices o ON o.id = a.office_id
        WHERE o.company_id = 189 AND e.deleted_at IS NULL AND e.no_show = 0
          AND e.result IS NOT NULL AND e.result <> '' AND e.release_date IS NOT NULL
    ) WHERE rn = 1 AND end_date IS NULL
)
SELECT l.patient_id, l.examination_id,
       greatest((SELECT count(*) FROM duty_has_risk dr WHERE dr.duty_id = l.duty_id), 1)
     * greatest((SELECT count(*) FROM examination_details ed
                 WHERE ed.examination_id = l.examination_id AND ed.deleted_at IS NULL), 1)
       AS fanout_rows
FROM latest l

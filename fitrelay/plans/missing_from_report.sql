-- Active employees without a row in their company's fitness report, and the first condition that leaves no exam.
WITH jobs AS (
    SELECT a.id, o.company_id, a.patient_id, a.start_date, a.end_date
    FROM assumptions a JOIN offices o ON o.id = a.office_id
    WHERE o.company_id IN (SELECT id FROM companies) AND a.patient_id IN (SELECT id FROM patients)
),
active AS (
    SELECT company_id, patient_id, min(start_date) AS active_since FROM jobs WHERE end_date IS NULL GROUP BY ALL
),
visits AS (
    SELECT j.company_id, j.patient_id, count(*) AS exams,
           count(*) FILTER (deleted_at IS NULL) AS present,
           count(*) FILTER (deleted_at IS NULL AND no_show = 0) AS attended,
           count(*) FILTER (deleted_at IS NULL AND no_show = 0 AND result <> '') AS judged,
           count(*) FILTER (deleted_at IS NULL AND no_show = 0 AND result <> '' AND release_date IS NOT NULL) AS released
    FROM jobs j JOIN examinations e ON e.assumption_id = j.id GROUP BY ALL
)
SELECT company_id, patient_id,
       CASE WHEN exams IS NULL THEN 'no_exam' WHEN present = 0 THEN 'deleted' WHEN attended = 0 THEN 'no_show'
            WHEN judged = 0 THEN 'no_result' WHEN released = 0 THEN 'unreleased' ELSE 'ended_contract' END AS reason,
       coalesce(exams, 0) AS exams, active_since
FROM active LEFT JOIN visits USING (company_id, patient_id)
ANTI JOIN {fitness_report_all_tenants} r USING (company_id, patient_id)

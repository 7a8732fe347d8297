-- Days worked at a company without a valid fitness judgement, joined into periods.
WITH visits AS (
    SELECT o.company_id, a.patient_id, f.expiration_date AS expires,
           CAST(timezone('Europe/Rome', timezone('UTC', e.start_date)) AS DATE) AS visit
    FROM {eligible_exams} e
    LEFT JOIN assumptions a ON a.id = e.assumption_id
    LEFT JOIN offices o ON o.id = a.office_id
    JOIN {asof_backfill} f USING (examination_id)
),
known AS (SELECT min(visit) AS first_day, max(visit) AS last_day FROM visits),
employed AS (
    SELECT DISTINCT o.company_id, a.patient_id, CAST(d.day AS DATE) AS day
    FROM assumptions a JOIN offices o ON o.id = a.office_id, known k,
    LATERAL unnest(generate_series(greatest(a.start_date, k.first_day),
                                   least(coalesce(a.end_date, k.last_day), k.last_day), INTERVAL 1 DAY)) d(day)
),
covered AS (
    SELECT DISTINCT company_id, patient_id, CAST(d.day AS DATE) AS day
    FROM visits v, LATERAL unnest(generate_series(v.visit, v.expires, INTERVAL 1 DAY)) d(day)
),
gaps AS (
    SELECT *, day - CAST(row_number() OVER (PARTITION BY company_id, patient_id ORDER BY day) AS INTEGER) AS run
    FROM (FROM employed ANTI JOIN covered USING (company_id, patient_id, day))
)
SELECT company_id, patient_id, min(day) AS gap_start, max(day) AS gap_end, CAST(count(*) AS INTEGER) AS days
FROM gaps GROUP BY company_id, patient_id, run

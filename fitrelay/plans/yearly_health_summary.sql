-- Workers examined per company and year, in total and per risk of the duty at their latest visit.
WITH visits AS (
    SELECT o.company_id, year(timezone('Europe/Rome', timezone('UTC', e.start_date))) AS visit_year, a.patient_id,
           a.duty_id, p.gender, e.result, e.start_date, e.examination_id
    FROM {eligible_exams} e JOIN assumptions a ON a.id = e.assumption_id
    JOIN offices o ON o.id = a.office_id JOIN patients p ON p.id = a.patient_id
),
latest AS (
    FROM visits
    QUALIFY row_number() OVER (PARTITION BY company_id, visit_year, patient_id ORDER BY start_date DESC, examination_id DESC) = 1
),
exposed AS (
    SELECT DISTINCT l.*, rtrim(lower(strip_accents(r.description)), ' ') AS risk
    FROM latest l JOIN duty_has_risk d USING (duty_id) JOIN risks r ON r.id = d.risk_id
    UNION ALL SELECT *, NULL FROM latest
)
SELECT company_id, CAST(visit_year AS INTEGER) AS year, risk, count(*) AS workers,
       count(*) FILTER (gender = 'F') AS women, count(*) FILTER (gender = 'M') AS men,
       count(*) FILTER (result = 'Idoneo') AS fit,
       count(*) FILTER (result IN ('Idoneo con prescrizioni', 'Idoneo con limitazioni',
                                   'Idoneo con limitazioni e prescrizioni')) AS restricted,
       count(*) FILTER (result IN ('Non idoneo', 'Non idoneo temporaneamente', 'Non idoneo permanentemente')) AS unfit
FROM exposed GROUP BY company_id, visit_year, risk

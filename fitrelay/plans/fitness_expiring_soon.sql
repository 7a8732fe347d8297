-- Active employees of company 189 whose fitness expired or expires within 60 days of the
-- latest recorded visit date.
WITH report AS (FROM {fitness_report}),
ref AS (SELECT CAST(max(start_date) AS DATE) AS as_of FROM examinations)
SELECT r.patient_id, r.position, r.last_name, r.first_name, r.fiscal_code, r.expiration_date,
       CAST(datediff('day', ref.as_of, r.expiration_date) AS INTEGER) AS days_left,
       CASE WHEN r.expiration_date < ref.as_of THEN 'expired' ELSE 'expiring' END AS status
FROM report r, ref
WHERE r.expiration_date IS NOT NULL AND datediff('day', ref.as_of, r.expiration_date) <= 60

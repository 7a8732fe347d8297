-- Visit start times as Rome wall time.
SELECT id AS examination_id, start_date,
       timezone('Europe/Rome', timezone('UTC', start_date)) AS rome_time
FROM examinations

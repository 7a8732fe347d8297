-- Rome wall time minus two hours, as ISO text with milliseconds and Z.
SELECT id AS examination_id,
       strftime(timezone('Europe/Rome', timezone('UTC', start_date)) - INTERVAL 2 HOUR,
                '%Y-%m-%dT%H:%M:%S.%gZ') AS last_visit_iso
FROM examinations

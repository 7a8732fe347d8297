-- The three date texts with NULL and the zero dates treated as missing.
SELECT id AS examination_id,
    CASE WHEN expiration_date IN ('0000-00-00', '0000-00-00 00:00:00') THEN NULL ELSE expiration_date END
        AS expiration_date,
    CASE WHEN transmission_date IN ('0000-00-00', '0000-00-00 00:00:00') THEN NULL ELSE transmission_date END
        AS transmission_date,
    CASE WHEN result_file_date IN ('0000-00-00', '0000-00-00 00:00:00') THEN NULL ELSE result_file_date END
        AS result_file_date
FROM examinations

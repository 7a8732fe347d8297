-- The three date texts as yyyy-MM-dd when they are a valid date or date-time, else NULL.
SELECT id AS examination_id,
    CASE WHEN regexp_full_match(expiration_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
         THEN strftime(CAST(try_strptime(left(expiration_date, 19), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE), '%Y-%m-%d')
    END AS expiration_date,
    CASE WHEN regexp_full_match(transmission_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
         THEN strftime(CAST(try_strptime(left(transmission_date, 19), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE), '%Y-%m-%d')
    END AS transmission_date,
    CASE WHEN regexp_full_match(result_file_date, '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2}(\.\d+)?)?')
         THEN strftime(CAST(try_strptime(left(result_file_date, 19), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S']) AS DATE), '%Y-%m-%d')
    END AS result_file_date
FROM examinations

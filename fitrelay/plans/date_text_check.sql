-- Count each kind of value in the three date text columns.
WITH cells AS (
    SELECT 'expiration_date' AS column_name, expiration_date AS v FROM examinations
    UNION ALL SELECT 'transmission_date', transmission_date FROM examinations
    UNION ALL SELECT 'result_file_date', result_file_date FROM examinations
)
SELECT column_name,
    CASE WHEN v IS NULL THEN 'null'
         WHEN v IN ('0000-00-00', '0000-00-00 00:00:00') THEN 'zero'
         WHEN v = '' THEN 'empty'
         WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2}') AND try_strptime(v, '%Y-%m-%d') IS NOT NULL THEN 'date'
         WHEN regexp_full_match(v, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d+)?')
              AND try_strptime(left(v, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'datetime'
         ELSE 'invalid' END AS kind,
    count(*) AS rows
FROM cells GROUP BY ALL

-- Rows per source table.
SELECT 'examinations' AS table_name, count(*) AS rows FROM examinations
UNION ALL SELECT 'assumptions', count(*) FROM assumptions
UNION ALL SELECT 'offices', count(*) FROM offices
UNION ALL SELECT 'companies', count(*) FROM companies
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'duties', count(*) FROM duties
UNION ALL SELECT 'duty_has_risk', count(*) FROM duty_has_risk
UNION ALL SELECT 'risks', count(*) FROM risks
UNION ALL SELECT 'users', count(*) FROM users
UNION ALL SELECT 'examination_details', count(*) FROM examination_details
UNION ALL SELECT 'tests', count(*) FROM tests

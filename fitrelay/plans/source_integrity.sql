-- Per link between source tables: rows, missing values and values that no row of the other table has.
WITH links AS (
    SELECT 'examinations' AS child_table, 'assumption_id' AS child_column, 'assumptions' AS parent_table, assumption_id AS value, assumption_id IN (SELECT id FROM assumptions) AS known FROM examinations
    UNION ALL SELECT 'examinations', 'user_id', 'users', user_id, user_id IN (SELECT id FROM users) FROM examinations
    UNION ALL SELECT 'examination_details', 'examination_id', 'examinations', examination_id, examination_id IN (SELECT id FROM examinations) FROM examination_details
    UNION ALL SELECT 'examination_details', 'test_id', 'tests', test_id, test_id IN (SELECT id FROM tests) FROM examination_details
    UNION ALL SELECT 'examination_details', 'user_id', 'users', user_id, user_id IN (SELECT id FROM users) FROM examination_details
    UNION ALL SELECT 'assumptions', 'patient_id', 'patients', patient_id, patient_id IN (SELECT id FROM patients) FROM assumptions
    UNION ALL SELECT 'assumptions', 'office_id', 'offices', office_id, office_id IN (SELECT id FROM offices) FROM assumptions
    UNION ALL SELECT 'assumptions', 'duty_id', 'duties', duty_id, duty_id IN (SELECT id FROM duties) FROM assumptions
    UNION ALL SELECT 'offices', 'company_id', 'companies', company_id, company_id IN (SELECT id FROM companies) FROM offices
    UNION ALL SELECT 'patients', 'company_id', 'companies', company_id, company_id IN (SELECT id FROM companies) FROM patients
    UNION ALL SELECT 'duties', 'office_id', 'offices', office_id, office_id IN (SELECT id FROM offices) FROM duties
    UNION ALL SELECT 'duty_has_risk', 'duty_id', 'duties', duty_id, duty_id IN (SELECT id FROM duties) FROM duty_has_risk
    UNION ALL SELECT 'duty_has_risk', 'risk_id', 'risks', risk_id, risk_id IN (SELECT id FROM risks) FROM duty_has_risk
)
SELECT child_table, child_column, parent_table, count(*) AS rows, count(*) - count(value) AS nulls,
       count(*) FILTER (value IS NOT NULL AND NOT known) AS orphans
FROM links GROUP BY ALL

-- Fitness report of company 189: its part of the report of all companies.
SELECT * EXCLUDE (company_id)
FROM {fitness_report_all_tenants}
WHERE company_id = 189

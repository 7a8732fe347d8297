-- Doctors then patients on the union of their column names.
SELECT id, name, surname, email, NULL::VARCHAR AS fiscal_code, NULL::VARCHAR AS gender FROM users
UNION ALL
SELECT id, name, surname, NULL::VARCHAR, fiscal_code, gender FROM patients

-- Every exam with its optional duty, doctor, office and company lookups.
SELECT e.id AS examination_id, d.description AS duty_description, d.base_periodicity,
       u.name AS doctor_name, u.surname AS doctor_surname, o.name AS office_name,
       c.business_name AS company_name
FROM examinations e
LEFT JOIN assumptions a ON a.id = e.assumption_id
LEFT JOIN duties d ON d.id = a.duty_id
LEFT JOIN users u ON u.id = e.user_id
LEFT JOIN offices o ON o.id = a.office_id
LEFT JOIN companies c ON c.id = o.company_id

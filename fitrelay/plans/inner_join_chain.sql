-- Exams attached to their contract, office and patient through required links.
SELECT e.id AS examination_id, e.assumption_id, a.patient_id, a.office_id, o.company_id
FROM examinations e
JOIN assumptions a ON a.id = e.assumption_id
JOIN offices o ON o.id = a.office_id
JOIN patients p ON p.id = a.patient_id

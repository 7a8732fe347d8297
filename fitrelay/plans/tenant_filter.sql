-- Offices of company 189, soft-deleted ones included.
SELECT id AS office_id, company_id, name FROM offices WHERE company_id = 189

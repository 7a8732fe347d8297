-- Per contract, the duty alias when set (even empty), else the duty label.
SELECT a.id AS assumption_id, coalesce(a.duty_alias, d.description) AS mansione
FROM assumptions a LEFT JOIN duties d ON d.id = a.duty_id

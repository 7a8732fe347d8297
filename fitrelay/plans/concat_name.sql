-- Each doctor's full name; NULL when either part is NULL.
SELECT id AS user_id, name || ' ' || surname AS medico_competente FROM users

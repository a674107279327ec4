SELECT DISTINCT ON (change_id) *
FROM registration_changes

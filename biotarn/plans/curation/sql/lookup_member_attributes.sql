SELECT m.*, s.subject_id IS NOT NULL AS is_known, sex, birth_date
FROM ranked_members m LEFT JOIN subjects s ON s.subject_id = m.subject_id

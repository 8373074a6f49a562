SELECT project, row_number() OVER (PARTITION BY project ORDER BY member_no) AS member_pos, individual,
       'p' || repeat('0', greatest(7 - length(individual::VARCHAR), 0)) || individual AS subject_id
FROM project_members

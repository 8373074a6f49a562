SELECT d.source, d.bronze_path, d.data_type, d.set_no, d.sample_set.vip_age, d.sample_set.add_freeze_thaw,
       m.member_pos, m.subject_id, if(m.member_pos % 2 = 1, 'case', 'control') AS case_control, s.data_id
FROM (SELECT *, unnest(sample_sets) AS sample_set, generate_subscripts(sample_sets, 1) AS set_no
      FROM delivered_datasets WHERE source <> 'register') d
JOIN ranked_members m USING (project)
LEFT JOIN study_samples s
    ON s.vendor = d.source AND s.file_path = d.bronze_path AND s.sample_no = (d.set_no - 1) * d.n_members + m.member_pos

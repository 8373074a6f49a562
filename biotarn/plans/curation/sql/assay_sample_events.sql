SELECT bronze_path AS dataset_filename, set_no::INTEGER AS set_no, member_pos, subject_id, 'sample' AS event_type,
       CASE vip_age WHEN '40yrs' THEN vip40_date WHEN '50yrs' THEN vip50_date
           WHEN '60yrs' THEN vip60_date END AS event_date,
       'plasma' AS sample_type, 'EDTA' AS sample_anti_coagulant, 'VIP' AS sample_setting,
       add_freeze_thaw + CASE vip_age
           WHEN '40yrs' THEN vip40_freezethaw WHEN '50yrs' THEN vip50_freezethaw WHEN '60yrs' THEN vip60_freezethaw
       END AS sample_freezethaw,
       3 AS sample_fasting, case_control, if(case_control = 'case', '9440', NULL) AS icd_o, data_id,
       data_type AS dataset_datatype
FROM shipped_samples LEFT JOIN subjects USING (subject_id)

SELECT file_path, row_no, column_name, raw_value, @clean(raw_value) AS cell,
       column_name NOT IN ('subject_id', 'pat_code', 'sex', 'delproj', 'pdatum', 'enk', 'fasta_enk', 'fasta_prov',
                           'q_date', 'sambo') AS is_measure
FROM register_rows UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (file_path, row_no))))

SELECT file_path, pat_code, row_no, count(*) OVER visit AS n_versions, subject_id, sex,
       @number(height) AS height, @number(weight) AS weight, @number(bmi) AS bmi, delproj, @date(pdatum) AS pdatum,
       enk, fasta_enk, fasta_prov, @date(q_date) AS q_date, @number(midja) AS midja, @number(skol) AS skol,
       @number(skol_mo) AS skol_mo, @number(hdl) AS hdl, @number(ldl) AS ldl, @number(stg) AS stg,
       @number(stg_mo) AS stg_mo, @number(blods0) AS blods0, @number(blods2) AS blods2, @int(sambo) AS sambo
FROM clean_register
WHERE pat_code IS NOT NULL
WINDOW visit AS (PARTITION BY file_path, pat_code)
QUALIFY row_no = max(row_no) OVER visit

SELECT m.*, lower(data_type) AS source,
       concat_ws('/', '/lake/1_bronze', project, dataset) || '/' || file_name AS bronze_path,
       coalesce(p.n, 0) AS n_members, n_members * coalesce(len(sample_sets), 0) AS n_samples
FROM manifest m LEFT JOIN (SELECT project, count(*) AS n FROM project_members GROUP BY project) p USING (project)

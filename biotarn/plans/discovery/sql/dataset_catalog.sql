WITH numbered AS (
    SELECT dataset_filename,
           list(value ->> '$' ORDER BY try_cast(field[14:] AS HUGEINT) NULLS FIRST, field)
               FILTER (regexp_full_match(field, 'subject_terms[0-9]*') AND (value ->> '$') IS NOT NULL) AS terms,
           count(*) FILTER (regexp_full_match(field, 'ethics[.][0-9]+')) AS n_approvals,
           max(@date(value ->> '$.date')) FILTER (regexp_full_match(field, 'ethics[.][0-9]+')) AS last_approval,
           count(*) FILTER (regexp_full_match(field, 'publicaitons[.][0-9]+')) AS n_publications
    FROM descriptor_fields
    GROUP BY dataset_filename
)
SELECT dataset_filename, doc ->> '$."dataset.datatype"' AS datatype, platform,
       @date(doc ->> '$."dataset.embargo"') AS embargo,
       coalesce(doc ->> '$."PI.1".name', doc ->> '$."PI.name"') AS lead_name,
       coalesce(terms, []) AS subject_terms, n_approvals::INTEGER AS n_approvals, last_approval,
       n_publications::INTEGER AS n_publications
FROM current_descriptors JOIN numbered USING (dataset_filename)

SELECT index_name, count(*) AS n_before, count(*) FILTER (goes) AS n_deleted, count(*) FILTER (NOT goes) AS n_after,
       min(doc_id) FILTER (NOT goes) AS first_doc_id
FROM (
    SELECT *, index_name = 'register_a--questionnaire--events' OR ends_with(index_name, '--sample--events')
              AND (doc ->> '$.case_control') IS NOT DISTINCT FROM 'control' AS goes
    FROM docs
)
GROUP BY index_name

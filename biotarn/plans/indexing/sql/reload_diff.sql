WITH texts AS (
    SELECT index_name, doc ->> '$."dataset.filename"' AS dataset_filename, body, sum(waiting) AS w,
           sum(1 - waiting) AS s
    FROM (
        SELECT index_name, body, doc, 0 AS waiting FROM docs
        UNION ALL
        SELECT index_name, body, doc, 1 FROM bulk_pairs WHERE status = 'loaded'
    )
    WHERE dataset_filename IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT index_name, dataset_filename, sum(least(w, s))::BIGINT AS n_unchanged,
       sum(greatest(w - s, 0))::BIGINT AS n_added,
       sum(greatest(s - w, 0))::BIGINT AS n_removed
FROM texts
GROUP BY index_name, dataset_filename
HAVING sum(w) > 0

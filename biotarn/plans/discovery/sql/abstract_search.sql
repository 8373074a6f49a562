SELECT doc_id, field AS publication, value ->> '$.pmid' AS pmid, dataset_filename,
       list_sort(list_distinct(hits)) AS matched, len(hits)::INTEGER AS n_hits
FROM (
    SELECT *,
           list_filter(@tokens(value ->> '$.abstract'), lambda word: word IN ('insulin', 'thawing', 'försök')) AS hits
    FROM doc_fields
    WHERE index_name = 'datasets' AND regexp_full_match(field, 'publicaitons[.][0-9]+')
)
WHERE len(hits) > 0

SELECT row_number() OVER (ORDER BY index_name, doc_id)::INTEGER AS hit_no, index_name, doc_id, body,
       count(*) OVER () AS total_hits
FROM docs
WHERE ends_with(index_name, '--sample--events') AND (doc ->> '$.sample_type') = 'plasma'
QUALIFY hit_no <= 10

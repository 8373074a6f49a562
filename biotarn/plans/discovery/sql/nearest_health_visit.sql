WITH dated AS (SELECT * FROM event_docs WHERE subject_id IS NOT NULL AND event_date IS NOT NULL)
SELECT s.doc_id, s.subject_id, s.event_date, h.doc_id AS health_doc_id,
       (h.event_date - s.event_date)::INTEGER AS gap_days,
       @number(h.doc ->> '$.bmi') AS bmi, @number(h.doc ->> '$.blods0') AS blods0
FROM dated s LEFT JOIN dated h ON h.subject_id = s.subject_id AND h.event_type = 'health,sample'
WHERE s.event_type = 'sample'
QUALIFY row_number() OVER (PARTITION BY s.doc_id ORDER BY abs(gap_days), h.event_date, h.doc_id) = 1

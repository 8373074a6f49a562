SELECT *, doc ->> '$.event_type' AS event_type, @date(doc ->> '$.event_date') AS event_date
FROM docs
WHERE ends_with(index_name, 'events')

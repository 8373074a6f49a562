SELECT subject_id, count(DISTINCT event_date) AS n_dates, min(event_date) AS first_date, max(event_date) AS last_date
FROM event_docs
WHERE subject_id IS NOT NULL
GROUP BY subject_id
HAVING n_dates > 1

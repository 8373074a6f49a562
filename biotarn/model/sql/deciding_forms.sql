SELECT subject_id, consent_id, decision, effective_at, count(*) OVER (PARTITION BY subject_id) AS n_forms
FROM (
    SELECT DISTINCT subject_id, consent_id, lower(trim(decision, ' ')) AS decision,
           coalesce(decided_at, received_at) AS effective_at
    FROM consents
)
WHERE subject_id IS NOT NULL AND decision IN ('consent', 'refusal')
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY effective_at DESC, consent_id DESC) = 1

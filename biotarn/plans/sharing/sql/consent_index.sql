SELECT subject_id, consent_id, decision, effective_at, n_forms FROM deciding_forms

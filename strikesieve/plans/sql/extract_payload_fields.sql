SELECT * EXCLUDE (answered_at, body) FROM provider_answers

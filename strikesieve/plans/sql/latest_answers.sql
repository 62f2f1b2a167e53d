SELECT * FROM provider_answers WHERE answered
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY answered_at DESC, answer_id DESC) = 1

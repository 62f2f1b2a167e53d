SELECT answer_id, symbol, answered_at,
    lag(ebitda) OVER (PARTITION BY symbol ORDER BY answered_at, answer_id) AS old_ebitda,
    ebitda AS new_ebitda, ebitda > 0 AS profitable
FROM provider_answers WHERE ebitda IS NOT NULL
QUALIFY (old_ebitda > 0) != profitable

WITH known AS (
    SELECT report, src_pos, symbol,
        (SELECT count(*) FROM filter_price_volume v
         WHERE v.symbol = i.symbol AND seen_at > captured_at - INTERVAL 7 DAYS AND seen_at <= captured_at) AS n_recent,
        (SELECT last(ebitda ORDER BY answered_at, answer_id) FROM provider_answers a
         WHERE a.symbol = i.symbol AND answered AND answered_at <= captured_at) AS ebitda
    FROM idea_texts i WHERE symbol IN (SELECT symbol FROM liquidity)
)
SELECT * FROM known WHERE n_recent > 0 AND ebitda > 0

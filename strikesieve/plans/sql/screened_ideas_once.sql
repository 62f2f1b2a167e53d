SELECT report, row_number() OVER (PARTITION BY report ORDER BY src_pos) AS id, src_pos, symbol, price_value AS price
FROM checked_ideas WHERE NOT is_unreadable AND symbol IN (SELECT symbol FROM screen_universe)

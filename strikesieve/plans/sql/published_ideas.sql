-- Every readable idea once per universe row of its symbol, numbered within its report.
SELECT i.*, row_number() OVER (PARTITION BY report ORDER BY i.src_pos) AS id
FROM checked_ideas i JOIN screen_universe u ON i.symbol = u.symbol
WHERE NOT is_unreadable

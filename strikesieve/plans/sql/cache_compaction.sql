SELECT id, symbol, fetched_date,
    CASE WHEN id NOT IN (SELECT id FROM one_row_per_symbol) THEN 'superseded'
         WHEN DATE '2025-03-28' - fetched_date > 30 THEN 'expired'
         ELSE 'kept' END AS fate
FROM ticker_cache

SELECT symbol,
    CASE WHEN answer_id IS NULL THEN 'cache_only'
         WHEN id IS NULL THEN 'feed_only'
         WHEN c.ebitda = f.ebitda OR coalesce(c.ebitda, f.ebitda) IS NULL THEN 'same'
         ELSE 'differs' END AS state,
    c.ebitda AS cached_ebitda, f.ebitda AS feed_ebitda, DATE '2025-03-28' - fetched_date AS age_days,
    id IS NOT NULL AND answer_id IS NOT NULL AND ((c.ebitda > 0) IS TRUE) != ((f.ebitda > 0) IS TRUE) AS changes_screen
FROM one_row_per_symbol c FULL JOIN latest_answers f USING (symbol)

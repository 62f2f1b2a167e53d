WITH limits AS (
    SELECT min_price, unnest([500, 1000, 2500, 10000, 50000]::BIGINT[]) AS volume_above
    FROM (SELECT unnest([5, 10, 15, 25, 50, 100]::BIGINT[]) AS min_price)
), members AS (
    SELECT min_price, volume_above, symbol, count(symbol) AS n_rows
    FROM limits LEFT JOIN filter_profitable ON price >= min_price AND volume > volume_above AND NOT isnan(price)
    GROUP BY ALL
)
SELECT min_price, volume_above, sum(n_rows)::BIGINT AS n_rows, count(symbol) AS n_symbols,
    coalesce(sum(n_ideas), 0)::BIGINT AS n_ideas
FROM members LEFT JOIN (SELECT symbol, count(*) AS n_ideas FROM idea_texts GROUP BY ALL) USING (symbol)
GROUP BY 1, 2

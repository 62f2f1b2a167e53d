WITH unlisted AS (
    SELECT source, symbol, count(*) AS n_rows, upper(regexp_replace(symbol, '[^A-Za-z0-9]', '', 'g')) AS folded
    FROM (SELECT report AS source, symbol FROM idea_texts UNION ALL SELECT 'unusual_volume', symbol FROM unusual_volume)
    ANTI JOIN liquidity USING (symbol)
    WHERE symbol IS NOT NULL
    GROUP BY ALL
)
SELECT u.*, count(listed) AS n_candidates, first(listed ORDER BY length(listed), listed) AS suggestion
FROM unlisted u
LEFT JOIN (SELECT DISTINCT symbol AS listed FROM liquidity)
    ON nullif(folded, '') = upper(regexp_replace(listed, '[^A-Za-z0-9]', '', 'g'))
GROUP BY ALL

SELECT symbol, industry, enterprisetoebitda, count(*) OVER peers AS n_peers,
    rank() OVER (PARTITION BY industry ORDER BY enterprisetoebitda) AS cheap_rank,
    median(enterprisetoebitda) OVER peers AS peer_median
FROM resolve_fundamentals WHERE industry IS NOT NULL AND ebitda > 0 AND enterprisetoebitda > 0
WINDOW peers AS (PARTITION BY industry)

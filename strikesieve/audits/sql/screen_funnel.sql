WITH reached AS (
    SELECT 1 AS step, symbol FROM unusual_volume
    UNION ALL SELECT 2, symbol FROM join_liquid
    UNION ALL SELECT 3, symbol FROM enrich_ebitda WHERE ebitda IS NOT NULL
    UNION ALL SELECT 4, symbol FROM filter_profitable
    UNION ALL SELECT 5, symbol FROM filter_profitable WHERE price >= 15 AND NOT isnan(price)
    UNION ALL SELECT 6, symbol FROM screen_universe
)
SELECT s.step::BIGINT AS step, stage, count(r.step) AS n_rows, count(DISTINCT symbol) AS n_symbols
FROM (VALUES (1, 'input'), (2, 'liquid'), (3, 'has_ebitda'), (4, 'profitable'), (5, 'price'), (6, 'volume')) s(step,
    stage)
LEFT JOIN reached r ON r.step = s.step
GROUP BY 1, 2

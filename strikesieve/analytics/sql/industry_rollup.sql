WITH sightings AS (
    SELECT DISTINCT src_pos, symbol, price, volume, industry,
        CASE lower(type) WHEN 'call' THEN 'Call' WHEN 'put' THEN 'Put' ELSE 'Other' END AS side
    FROM screen_universe JOIN resolve_fundamentals USING (symbol)
)
SELECT (grouping(industry) + grouping(side))::BIGINT AS level, industry, side, count(*) AS n_sightings,
    count(DISTINCT symbol) AS n_symbols, coalesce(sum(volume), 0)::BIGINT AS total_volume,
    sum(price * volume) / sum(volume) AS mean_price
FROM sightings GROUP BY ROLLUP (industry, side)

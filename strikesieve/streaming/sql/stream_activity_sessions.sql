WITH marked AS (
    SELECT *, seen_at > lag(seen_at) OVER (PARTITION BY symbol ORDER BY seen_at) + INTERVAL 30 MINUTES AS starts
    FROM unusual_volume WHERE symbol IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY seen_at) AS burst FROM marked
)
SELECT symbol, min(seen_at) AS first_seen, max(seen_at) AS last_seen, count(*) AS n_sightings, max(volume) AS max_volume
FROM numbered GROUP BY symbol, burst

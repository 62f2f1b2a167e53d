SELECT symbol, date_trunc('hour', seen_at) AS window_start, count(*) AS n_sightings,
    count(*) FILTER (lower(type) = 'call') AS n_calls, count(*) FILTER (lower(type) = 'put') AS n_puts,
    max(volume) AS max_volume, max(multiple) AS max_multiple
FROM unusual_volume WHERE symbol IS NOT NULL GROUP BY 1, 2

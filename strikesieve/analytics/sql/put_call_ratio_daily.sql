WITH last_sightings AS (
    SELECT * FROM option_sightings WHERE volume > 0
    QUALIFY row_number() OVER (PARTITION BY symbol, expiry, strike_price, type, day ORDER BY seen_at DESC,
        src_pos DESC) = 1
)
SELECT symbol, day, count(*) AS n_contracts,
    coalesce(sum(volume) FILTER (type = 'call'), 0)::BIGINT AS call_volume,
    coalesce(sum(volume) FILTER (type = 'put'), 0)::BIGINT AS put_volume,
    put_volume / nullif(call_volume, 0) AS put_call_ratio
FROM last_sightings GROUP BY symbol, day

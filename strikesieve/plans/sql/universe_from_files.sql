WITH chosen AS (
    SELECT run_id, file_name, max(file_id) AS file_id FROM run_files GROUP BY ALL
), headers AS (
    SELECT file_id, list(value ORDER BY value) FILTER (value IN ('symbol', 'price', 'volume')) AS needed,
        count(*) FILTER (value = 'symbol') AS n_symbol
    FROM csv_fields WHERE row_no = 0 GROUP BY ALL
), records AS (
    SELECT run_id, file_name, row_no,
        max(value) FILTER (header = 'symbol') AS symbol,
        max(trim(value, ' ')) FILTER (header = 'price') AS price,
        max(trim(value, ' ')) FILTER (header = 'volume') AS volume
    FROM chosen JOIN headers USING (file_id) JOIN csv_scan USING (file_id)
    WHERE CASE file_name WHEN 'unusual_volume.csv' THEN needed = ['price', 'symbol', 'volume'] ELSE n_symbol = 1 END
    GROUP BY ALL
), sightings AS (
    SELECT run_id, row_no, symbol, try_cast(r.price AS DOUBLE) AS price, try_cast(r.volume AS BIGINT) AS volume
    FROM records r WHERE file_name = 'unusual_volume.csv'
    QUALIFY bool_and(
        (r.price IS NULL OR regexp_full_match(r.price, '[+-]?(\d+\.?\d*|\.\d+)'))
        AND (r.volume IS NULL OR regexp_full_match(r.volume, '[+-]?\d+') AND try_cast(r.volume AS BIGINT) IS NOT NULL)
    ) OVER (PARTITION BY run_id)
)
SELECT v.*, f.ebitda
FROM sightings v
JOIN records l ON l.run_id = v.run_id AND l.symbol = v.symbol AND l.file_name = 'liquidity.csv'
JOIN known_fundamentals f ON f.symbol = v.symbol
WHERE v.price >= 15 AND v.volume > 1000 AND f.ebitda > 0

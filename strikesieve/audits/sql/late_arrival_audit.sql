WITH lags AS (
    SELECT seen_at::DATE AS day, (epoch_us(max(seen_at) OVER (ORDER BY src_pos)) - epoch_us(seen_at)) // 1000000 AS late
    FROM unusual_volume
)
SELECT day, count(*) AS n_rows, count(*) FILTER (late > 60) AS n_over_minute,
    count(*) FILTER (late > 3600) AS n_over_hour,
    count(*) FILTER (late > 86400) AS n_over_day, max(late) AS max_late_seconds
FROM lags GROUP BY day

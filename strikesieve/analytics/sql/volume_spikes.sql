WITH days AS (
    SELECT day, row_number() OVER (ORDER BY day) AS day_no
    FROM (SELECT DISTINCT seen_at::DATE AS day FROM unusual_volume)
), daily AS (
    SELECT symbol, day, day_no, call_volume + put_volume AS day_volume FROM put_call_ratio_daily JOIN days USING (day)
)
SELECT d.symbol, d.day, d.day_volume, count(*) AS active_days, avg(b.day_volume) AS baseline,
    d.day_volume / avg(b.day_volume) AS ratio
FROM daily d JOIN daily b ON b.symbol = d.symbol AND b.day_no BETWEEN d.day_no - 20 AND d.day_no - 1
GROUP BY 1, 2, 3
HAVING count(*) >= 3 AND d.day_volume::HUGEINT * count(*) >= 3 * sum(b.day_volume)

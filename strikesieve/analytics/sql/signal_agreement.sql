WITH listings AS (
    SELECT symbol, list_date, if(count(DISTINCT word) = 2, 'mixed', min(word)) AS signal
    FROM (SELECT *, lower(trim(condition, ' ')) AS word FROM overbought_oversold)
    WHERE word IN ('overbought', 'oversold') GROUP BY ALL
)
SELECT src_pos, s.symbol, list_date, coalesce(l.signal, 'none') AS signal,
    CASE WHEN lower(trim(strategy, ' ')) || '/' || l.signal IN ('bearish/overbought', 'bullish/oversold') THEN true
         WHEN lower(trim(strategy, ' ')) || '/' || l.signal IN ('bearish/oversold', 'bullish/overbought') THEN false
    END AS agrees
FROM credit_spreads s
LEFT JOIN listings l ON l.symbol = s.symbol AND list_date BETWEEN captured_at::DATE - 7 AND captured_at::DATE - 1
QUALIFY row_number() OVER (PARTITION BY src_pos ORDER BY list_date DESC) = 1

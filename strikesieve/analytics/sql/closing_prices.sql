SELECT symbol, close_date, arg_max(close, quote_id) AS close
FROM daily_closes WHERE isfinite(close) AND close > 0 GROUP BY ALL

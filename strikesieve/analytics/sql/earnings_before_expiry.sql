WITH dated AS (
    SELECT *, coalesce(earnings_date, (
        SELECT min(as_earnings_date) FROM liquidity l JOIN text_values ON text = l.earning_date
        WHERE l.symbol = i.symbol AND as_earnings_date >= captured_at::DATE)) AS found
    FROM typed_ideas i
)
SELECT report, src_pos, symbol, expiry, found AS earnings_date,
    CASE WHEN d.earnings_date IS NOT NULL THEN 'idea' WHEN found IS NOT NULL THEN 'liquidity' ELSE 'none' END AS source,
    CASE WHEN expiry IS NOT NULL THEN found BETWEEN captured_at::DATE AND expiry END AS exposed
FROM dated d

SELECT i.src_pos, i.symbol, count(v.src_pos) AS n_sightings, count(DISTINCT strike_price) AS n_strikes,
    max(volume) AS max_volume
FROM typed_ideas i
LEFT JOIN option_sightings v ON v.symbol = i.symbol AND v.expiry = i.expiry AND v.type = lower(i.type)
    AND strike_price >= CASE WHEN strike < buy_strike THEN strike ELSE buy_strike END
    AND strike_price <= CASE WHEN strike < buy_strike THEN buy_strike ELSE strike END
WHERE report = 'credit_spreads'
GROUP BY 1, 2

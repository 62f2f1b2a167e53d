SELECT v.symbol, count(*) AS n_rows, min(seen_at) AS first_seen, max(seen_at) AS last_seen, max(v.volume) AS max_volume
FROM screen_universe JOIN unusual_volume v USING (src_pos) GROUP BY 1

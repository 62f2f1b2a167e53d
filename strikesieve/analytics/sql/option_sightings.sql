-- The sightings that name an option in full.
SELECT v.* REPLACE (as_date AS expiry, lower(type) AS type), seen_at::DATE AS day
FROM unusual_volume v JOIN text_values ON text = v.expiry
WHERE symbol IS NOT NULL AND isfinite(strike_price) AND as_date IS NOT NULL AND lower(type) IN ('call', 'put')

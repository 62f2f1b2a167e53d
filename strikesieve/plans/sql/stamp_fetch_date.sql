SELECT * EXCLUDE (source), DATE '2025-03-28' AS fetched_date FROM resolve_fundamentals WHERE source = 'feed'

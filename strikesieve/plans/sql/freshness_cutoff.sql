SELECT page_id, captured_at AS as_of, captured_at - INTERVAL 24 HOURS AS cutoff,
    CASE WHEN captured_at = captured_at::DATE THEN captured_at::DATE - 1 ELSE captured_at::DATE END AS oldest_fresh_date
FROM report_pages

SELECT * FROM stamp_fetch_date
UNION ALL BY NAME
SELECT * EXCLUDE (id) FROM project_fundamentals WHERE symbol NOT IN (SELECT symbol FROM stamp_fetch_date)

SELECT * FROM project_fundamentals WHERE fetched_date >= TIMESTAMP '2025-03-28 22:00:00' - INTERVAL 24 HOURS

SELECT *, 'comment' AS comment, ' ' AS on_date, true AS is_active, true AS is_featured FROM covered_calls

SELECT * FROM project_fundamentals
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY fetched_date DESC, id DESC) = 1

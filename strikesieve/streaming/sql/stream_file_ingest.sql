SELECT file_id, run_id, file_name, if(count(col_no) > 0, 'loaded', 'unreadable') AS status, max(col_no) AS n_columns,
    coalesce(max(row_no), 0) AS n_records, count(value) FILTER (row_no > 0) AS n_values
FROM run_files LEFT JOIN csv_fields USING (file_id) GROUP BY 1, 2, 3

SELECT h.file_id, h.col_no, file_name, h.value AS header,
    CASE WHEN count(v.value) = 0 THEN 'empty'
         WHEN bool_and(regexp_full_match(v.value, ' *[+-]?\d+ *'))
             AND count(try_cast(v.value AS BIGINT)) = count(v.value)
            THEN 'bigint'
         WHEN bool_and(regexp_full_match(v.value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')) THEN 'double'
         WHEN bool_and(lower(trim(v.value, ' ')) IN ('true', 'false')) THEN 'boolean'
         ELSE 'string' END AS inferred_type,
    count(v.value) AS n_values, count(v.row_no) - count(v.value) AS n_nulls
FROM csv_fields h
JOIN run_files f ON f.file_id = h.file_id
LEFT JOIN csv_scan v ON v.file_id = h.file_id AND v.col_no = h.col_no
WHERE h.row_no = 0
GROUP BY 1, 2, 3, 4

SELECT r.file_id, r.row_no, h.col_no, h.value AS header, v.value
FROM csv_fields r
JOIN csv_fields h ON h.file_id = r.file_id AND h.row_no = 0
LEFT JOIN csv_fields v ON v.file_id = r.file_id AND v.row_no = r.row_no AND v.col_no = h.col_no
WHERE r.row_no > 0 AND r.col_no = 1

-- Every field of the readable files. Row 0 is the header.
WITH tokenized AS (
    SELECT file_id,
        regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || chr(10),
            '("([^"]|"")*"|[^,\n]*?)(,|\r?\n)') AS tokens
    FROM run_files
), tokens AS (
    SELECT file_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM tokenized
), lines AS (
    SELECT file_id, place, regexp_replace(token, '(,|\r?\n)$', '') AS field,
        count(*) FILTER (token NOT LIKE '%,') OVER (
            PARTITION BY file_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS line_no
    FROM tokens
), filled AS (
    SELECT * FROM lines QUALIFY field != '' OR count(*) OVER (PARTITION BY file_id, line_no) > 1
), numbered AS (
    SELECT file_id, field,
        dense_rank() OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS row_no,
        row_number() OVER (PARTITION BY file_id, line_no ORDER BY place) AS col_no
    FROM filled
)
SELECT file_id, row_no, col_no,
    nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '') AS value
FROM numbered
WINDOW whole_file AS (PARTITION BY file_id)
QUALIFY max(col_no) OVER whole_file = max(col_no) FILTER (row_no = 0) OVER whole_file
    AND bool_and(field NOT LIKE '"%' OR regexp_full_match(field, '"([^"]|"")*"')) OVER whole_file

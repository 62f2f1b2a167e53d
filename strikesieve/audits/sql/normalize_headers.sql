WITH lowered AS (
    SELECT file_id, file_name, value AS header, translate(lower(value), ' /', '__') AS plain
    FROM csv_fields JOIN run_files USING (file_id) WHERE row_no = 0 AND value IS NOT NULL
), named AS (
    SELECT *, if(file_name = 'credit_spread.csv' AND plain = 'iv_rank', 'rank', plain) AS name FROM lowered
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY file_id, name) AS n_uses FROM named
)
SELECT file_name, header, name, count(DISTINCT file_id) AS n_files,
    count(DISTINCT file_id) FILTER (n_uses > 1) AS n_collisions
FROM counted GROUP BY ALL

WITH chosen AS (
    SELECT run_id, file_name, max(file_id) AS file_id FROM run_files GROUP BY ALL
), usable_runs AS (
    SELECT run_id FROM (
        SELECT run_id, file_name, file_id FROM chosen JOIN csv_fields USING (file_id) WHERE row_no = 0 GROUP BY ALL
        HAVING CASE file_name
            WHEN 'liquidity.csv' THEN count(*) FILTER (value = 'symbol') = 1
            WHEN 'unusual_volume.csv' THEN list(value ORDER BY value) FILTER (value IN ('symbol', 'price', 'volume'))
                = ['price', 'symbol', 'volume'] END
    ) WHERE file_name = 'liquidity.csv' OR file_id NOT IN (
        SELECT file_id FROM csv_scan WHERE value IS NOT NULL AND CASE header
            WHEN 'price' THEN NOT regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+) *')
            WHEN 'volume' THEN NOT regexp_full_match(value, ' *[+-]?\d+ *') OR try_cast(value AS BIGINT) IS NULL END)
    GROUP BY ALL HAVING count(*) = 2
), names AS (
    SELECT run_id, file_name, file_id, col_no, translate(lower(value), ' /', '__') AS plain,
        if(file_name = 'credit_spread.csv' AND plain = 'iv_rank', 'rank', plain) AS name,
        list_contains(if(file_name = 'credit_spread.csv', ['symbol', 'price', 'rank'],
            ['symbol', 'stock_price', 'expiry']), name) AS is_needed
    FROM chosen JOIN usable_runs USING (run_id) JOIN csv_fields USING (file_id)
    WHERE row_no = 0 AND value IS NOT NULL AND file_name IN ('credit_spread.csv', 'shortput.csv', 'covered_calls.csv')
), cells AS (
    SELECT run_id, file_name, row_no, col_no, name, is_needed, value,
        try_cast(regexp_extract(trim(translate(value, if(name = 'rank', '%', '$,'), ''), ' '),
            '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE) AS number,
        CASE WHEN regexp_full_match(value, ' *(\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d) *') AND value NOT LIKE '%0000%'
            THEN try_strptime(trim(value, ' '), ['%m/%d/%Y', '%Y-%m-%d']) END AS midnight
    FROM names JOIN csv_scan USING (file_id, col_no)
    WHERE file_id IN (
        SELECT file_id FROM names GROUP BY ALL HAVING count(DISTINCT name) = count(*) AND sum(is_needed::INT) = 3)
), records AS (
    SELECT run_id, file_name, row_no, max(value) FILTER (name = 'symbol') AS symbol,
        max(number) FILTER (is_needed AND name LIKE '%price') AS price,
        max(number) FILTER (is_needed AND name = 'rank') AS rank,
        max(midnight) FILTER (is_needed AND name = 'expiry') AS expiry,
        coalesce(string_agg(name || '=' || coalesce(value, ''), '|' ORDER BY col_no) FILTER (NOT is_needed), '')
            AS other_columns,
        bool_or(is_needed AND name != 'symbol' AND value IS NOT NULL
            AND if(name = 'expiry', midnight IS NULL, number IS NULL)) AS is_bad
    FROM cells GROUP BY ALL
), sound AS (
    SELECT * FROM records QUALIFY NOT bool_or(is_bad) OVER (PARTITION BY run_id, file_name)
)
SELECT r.run_id, file_name, r.row_no,
    CASE WHEN u.symbol IS NOT NULL
        THEN row_number() OVER (PARTITION BY r.run_id, file_name, u.symbol IS NULL ORDER BY r.row_no) END AS id,
    r.symbol, r.price, rank, expiry, other_columns
FROM sound r LEFT JOIN universe_from_files u ON u.run_id = r.run_id AND u.symbol = r.symbol

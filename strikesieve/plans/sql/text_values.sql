-- Every text in the reports, the sightings and the liquidity list, read in each of the forms.
WITH texts AS (
    SELECT unnest([price_text, strike_text, buy_strike, expiry, premium, width, prem_width, iv_rank,
        earnings_date]) AS text
    FROM idea_texts
    UNION SELECT expiry FROM unusual_volume
    UNION SELECT unnest([rank, earning_date]) FROM liquidity
), parts AS (
    SELECT text,
        [regexp_extract(trim(translate(text, signs, ''), ' '), '^[+-]?(\d+\.?\d*|\.\d+)$')
            FOR signs IN ['$,', '%']] AS digits,
        [CASE WHEN regexp_full_match(word, '\d\d?/\d\d?/\d{4}|\d{4}-\d\d-\d\d') AND word NOT LIKE '%0000%'
              THEN try_strptime(word, ['%m/%d/%Y', '%Y-%m-%d'])::DATE END
         FOR word IN string_split(trim(text, ' '), ' ')] AS days
    FROM texts
)
SELECT text,
    try_cast(digits[1] AS DOUBLE) AS as_money,
    try_cast(digits[2] AS DOUBLE) AS as_percent,
    try_cast(digits[1] AS DECIMAL(24, 9)) AS as_exact_money,
    try_cast(digits[2] AS DECIMAL(24, 9)) AS as_exact_percent,
    CASE WHEN len(days) = 1 THEN days[1] END AS as_date,
    list_any_value(days) AS as_earnings_date
FROM parts

-- Each answer once, with its JSON object if it has one, and its typed fields.
WITH parsed AS (
    SELECT DISTINCT answer_id, symbol, answered_at,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM fundamentals_feed
), picked AS (
    SELECT *,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT') THEN try_cast(v AS BIGINT) END
         FOR v IN json_extract(body, ['overallRisk', 'sharesShort'])] AS whole,
        [CASE WHEN json_type(v) IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND isfinite(try_cast(v AS DOUBLE))
              THEN try_cast(v AS DOUBLE) END
         FOR v IN json_extract(body,
             ['enterpriseToEbitda', 'ebitda', 'quickRatio', 'currentRatio', 'revenueGrowth'])] AS n
    FROM parsed
)
SELECT answer_id, symbol, answered_at, body, body IS NOT NULL AS answered,
    whole[1] AS overallrisk, whole[2] AS sharesshort,
    n[1] AS enterprisetoebitda, n[2] AS ebitda, n[3] AS quickratio, n[4] AS currentratio, n[5] AS revenuegrowth,
    CASE WHEN json_type(body, 'industry') = 'VARCHAR' THEN json_extract_string(body, 'industry') END AS industry
FROM picked

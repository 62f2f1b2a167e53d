SELECT id, symbol, overallrisk, sharesshort,
    if(isnan(enterprisetoebitda), NULL, enterprisetoebitda) AS enterprisetoebitda,
    if(isnan(ebitda), NULL, ebitda) AS ebitda,
    if(isnan(quickratio), NULL, quickratio) AS quickratio,
    if(isnan(currentratio), NULL, currentratio) AS currentratio,
    if(isnan(revenuegrowth), NULL, revenuegrowth) AS revenuegrowth,
    industry, fetched_date
FROM ticker_cache

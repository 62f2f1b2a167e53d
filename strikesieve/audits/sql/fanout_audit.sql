WITH counted AS (
    SELECT symbol,
        (SELECT count(*) FROM filter_price_volume v WHERE v.symbol = u.symbol) AS n_sightings,
        (SELECT count(*) FROM liquidity l WHERE l.symbol = u.symbol) AS n_listings,
        (SELECT count(*) FROM checked_ideas i WHERE i.symbol = u.symbol AND NOT is_unreadable) AS n_ideas,
        (SELECT count(*) FROM published_ideas p WHERE p.symbol = u.symbol) AS n_published
    FROM (SELECT DISTINCT symbol FROM screen_universe) u
)
SELECT *, n_published / nullif(sum(n_published) OVER (), 0) AS share FROM counted

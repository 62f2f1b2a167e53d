SELECT report, n_recent IS NOT NULL AS passed, count(*) AS n_ideas, avg(worthless::INT) AS worthless_share,
    avg((pnl > 0)::INT) AS winning_share, avg(pnl) AS mean_pnl, min(pnl) AS worst_pnl
FROM idea_outcomes LEFT JOIN point_in_time_screen USING (report, src_pos)
GROUP BY 1, 2

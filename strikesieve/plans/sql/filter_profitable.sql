SELECT * FROM enrich_ebitda WHERE ebitda > 0

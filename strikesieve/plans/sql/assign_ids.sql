SELECT src_pos, symbol, row_number() OVER (ORDER BY src_pos) AS id FROM unusual_volume

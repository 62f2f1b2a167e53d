SELECT DISTINCT * EXCLUDE (src_pos) FROM unusual_volume

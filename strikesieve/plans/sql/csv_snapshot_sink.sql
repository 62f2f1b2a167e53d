SELECT src_pos, nullif(left(COLUMNS(* EXCLUDE (src_pos, captured_at)), 255), ''), captured_at FROM short_puts

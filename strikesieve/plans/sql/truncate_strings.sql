SELECT src_pos, left(COLUMNS(* EXCLUDE (src_pos, captured_at)), 255), captured_at FROM covered_calls

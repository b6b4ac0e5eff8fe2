SELECT side, row_no, match_key FROM cleaned WHERE side <> 'change'

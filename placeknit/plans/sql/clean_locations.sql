SELECT side, row_no, zip, name, address, match_key, lat, lon FROM cleaned WHERE side <> 'change'

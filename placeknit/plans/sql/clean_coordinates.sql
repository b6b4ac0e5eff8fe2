SELECT side, row_no, exact_lat, exact_lon, lat, lon FROM cleaned WHERE side <> 'change'

SELECT side, row_no, street_address, address FROM cleaned WHERE side <> 'change'

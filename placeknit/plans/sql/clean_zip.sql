SELECT side, row_no, postal_code, zip FROM cleaned WHERE side <> 'change'

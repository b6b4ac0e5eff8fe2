SELECT side, row_no, customer_desc, name FROM cleaned WHERE side <> 'change'

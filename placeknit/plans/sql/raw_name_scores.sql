SELECT row_id, master_row, a AS incoming_name, b AS master_name, $score AS score, verdict
FROM (SELECT *, i.customer_desc AS a, m.customer_desc AS b FROM reviewed)

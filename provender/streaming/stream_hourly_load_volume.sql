-- Arriving invoice lines per load hour and how many were more than seven days late.
SELECT date_trunc('hour', loaded_at) AS hour_start, count(*) AS lines,
       count(*) FILTER (WHERE invoice_date IS NOT NULL AND loaded_at > CAST(invoice_date + 7 AS TIMESTAMP)) AS late_lines
FROM dc_invoice_transaction GROUP BY 1

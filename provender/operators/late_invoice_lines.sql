-- Invoice lines loaded more than seven days after midnight of their invoice date.
SELECT asinvoiceid, asdcitemid, invoice_date, loaded_at,
       CAST(CAST(loaded_at AS DATE) - invoice_date AS INTEGER) AS lag_days
FROM dc_invoice_transaction
WHERE invoice_date IS NOT NULL AND loaded_at > CAST(invoice_date + 7 AS TIMESTAMP)

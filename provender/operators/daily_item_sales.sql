-- Quantity, cost and lines per DC item and invoice date, tombstoned lines excluded.
SELECT asdcitemid, invoice_date,
       coalesce(sum(delivered_quantity), 0)::DOUBLE AS quantity, coalesce(sum(delivered_cost), 0)::DOUBLE AS cost,
       count(*) AS lines
FROM dc_invoice_transaction t
WHERE asdcitemid IS NOT NULL AND invoice_date IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM dc_invoice_delete d WHERE d.asinvoiceid = t.asinvoiceid)
GROUP BY 1, 2

-- Live invoice lines: both crosswalk rows, no tombstone, blank keys labelled.
SELECT t.asinvoiceid, t.ascustomerid, t.asdcitemid, t.invoice_date, t.delivered_quantity, t.delivered_cost,
       CASE WHEN cm.extid IS NULL OR cm.extid = '' THEN 'UNMAPPED' ELSE cm.extid END AS restaurant_number,
       CASE WHEN im.extid IS NULL OR im.extid = '' THEN 'UNMAPPED' ELSE im.extid END AS product_number,
       CASE WHEN im.dcextid IS NULL OR im.dcextid = '' THEN 'UNMAPPED' ELSE im.dcextid END AS dc_number
FROM dc_invoice_transaction t
JOIN dc_customer_mapping cm ON t.ascustomerid = cm.ascustomerid
JOIN dc_item_mapping im ON t.asdcitemid = im.asdcitemid
WHERE NOT EXISTS (SELECT 1 FROM dc_invoice_delete d WHERE d.asinvoiceid = t.asinvoiceid)

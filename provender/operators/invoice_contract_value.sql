-- Contract value of each live invoice line: the month's landed cost (through existing product and DC rows)
-- times delivered quantity; one row per matching cost group, or one row priced 0.
WITH cost AS (
  SELECT procurer_number, product_number, reporting_month, currency,
         sum(landed)::DOUBLE / count(landed) AS price
  FROM (
    SELECT DISTINCT p.procurer_number, k.product_number,
           CAST(date_trunc('month', p.start_date) AS DATE) AS reporting_month, p.currency,
           coalesce(p.landed_cost_total, 0) AS landed
    FROM contract_pricing_ew p
    LEFT JOIN (SELECT DISTINCT product_number FROM product_details) k ON p.product_number = k.product_number
  ) x
  WHERE product_number IS NOT NULL
    AND procurer_number IN (SELECT trading_partner_number FROM trading_partner_details)
  GROUP BY 1, 2, 3, 4
), live AS (
  SELECT t.asinvoiceid, t.invoice_date, t.delivered_quantity, im.extid AS product_key, im.dcextid AS dc_key,
         CASE WHEN im.extid IS NULL OR im.extid = '' THEN 'UNMAPPED' ELSE im.extid END AS product_number,
         CASE WHEN im.dcextid IS NULL OR im.dcextid = '' THEN 'UNMAPPED' ELSE im.dcextid END AS dc_number
  FROM dc_invoice_transaction t
  JOIN dc_customer_mapping cm ON t.ascustomerid = cm.ascustomerid
  JOIN dc_item_mapping im ON t.asdcitemid = im.asdcitemid
  WHERE NOT EXISTS (SELECT 1 FROM dc_invoice_delete d WHERE d.asinvoiceid = t.asinvoiceid)
)
SELECT l.asinvoiceid, l.product_number, l.dc_number, CAST(date_trunc('month', l.invoice_date) AS DATE) AS invoice_month,
       coalesce(c.price, 0.0) AS lcr_delivered_price,
       coalesce(c.price * CAST(l.delivered_quantity AS DOUBLE), 0.0) AS lcr_inventory_value
FROM live l
LEFT JOIN cost c ON c.product_number = l.product_key AND c.procurer_number = l.dc_key
                AND c.reporting_month = CAST(date_trunc('month', l.invoice_date) AS DATE)

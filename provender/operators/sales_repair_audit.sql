-- Per reporting week: rows, and how often reported W1 and WTD were missing and repaired.
WITH live AS (
  SELECT s.*,
         CASE WHEN im.extid IS NULL OR im.extid = '' THEN 'UNMAPPED' ELSE im.extid END AS product_number,
         CASE WHEN im.dcextid IS NULL OR im.dcextid = '' THEN 'UNMAPPED' ELSE im.dcextid END AS trading_partner_number
  FROM dc_inventory s
  JOIN dc_item_mapping im ON s.asdcitemid = im.asdcitemid
  WHERE NOT EXISTS (SELECT 1 FROM dc_inventory_delete d WHERE d.asdcinventoryid = s.asdcinventoryid)
), cal AS (
  SELECT DISTINCT inventory_date FROM dc_inventory WHERE inventory_date IS NOT NULL
), latest AS (
  SELECT max(inventory_date) AS latest_inventory_date FROM dc_inventory
), starts AS (
  SELECT trading_partner_number, product_number, min(inventory_date) AS first_date FROM live GROUP BY 1, 2
), spine AS (
  SELECT c.inventory_date, st.trading_partner_number, st.product_number
  FROM starts st JOIN cal c ON c.inventory_date >= st.first_date
), ld AS (
  SELECT DISTINCT trading_partner_number, product_number, inventory_date FROM live
), cf AS (
  SELECT sp.inventory_date, sp.trading_partner_number, sp.product_number, max(ld.inventory_date) AS last_reported
  FROM spine sp
  JOIN ld ON ld.trading_partner_number = sp.trading_partner_number AND ld.product_number = sp.product_number
         AND ld.inventory_date BETWEEN sp.inventory_date - 10 AND sp.inventory_date
  GROUP BY 1, 2, 3
), carried AS (
  SELECT cf.inventory_date, cf.last_reported, l.*  EXCLUDE (inventory_date)
  FROM cf JOIN live l ON l.product_number = cf.product_number AND l.trading_partner_number = cf.trading_partner_number
                     AND l.inventory_date = cf.last_reported
),
inv AS (
  SELECT t.asdcitemid, t.invoice_date, t.delivered_quantity
  FROM dc_invoice_transaction t LEFT JOIN dc_invoice_delete d ON t.asinvoiceid = d.asinvoiceid
),
w1 AS (
  SELECT asdcitemid, CAST(invoice_date - CAST(dayofweek(invoice_date) AS INTEGER) AS DATE) AS wk, sum(delivered_quantity) AS w1
  FROM inv GROUP BY 1, 2
),
wtd AS (
  SELECT c.inventory_date, c.asdcitemid, sum(i.delivered_quantity) AS q
  FROM (SELECT DISTINCT inventory_date, asdcitemid FROM carried) c
  JOIN inv i ON i.asdcitemid = c.asdcitemid AND CAST(i.invoice_date - CAST(dayofweek(i.invoice_date) AS INTEGER) AS DATE) = CAST(c.inventory_date - CAST(dayofweek(c.inventory_date) AS INTEGER) AS DATE)
            AND i.invoice_date <= c.inventory_date
  GROUP BY 1, 2
), r AS (
  SELECT CAST(c.inventory_date - CAST(dayofweek(c.inventory_date) AS INTEGER) AS DATE) AS week_start_date, c.week_1_sales AS rw1, c.total_wtd_sales_qty AS rwtd,
         coalesce(CASE WHEN c.week_1_sales = 0 OR c.week_1_sales IS NULL THEN w1.w1 ELSE c.week_1_sales END, 0) AS w1v,
         coalesce(CASE WHEN c.total_wtd_sales_qty = 0 OR c.total_wtd_sales_qty IS NULL THEN w.q ELSE c.total_wtd_sales_qty END, 0) AS wtdv
  FROM carried c
  LEFT JOIN w1 ON w1.asdcitemid = c.asdcitemid AND w1.wk = CAST(c.inventory_date - CAST(dayofweek(c.inventory_date) AS INTEGER) AS DATE) - 7
  LEFT JOIN wtd w ON w.inventory_date = c.inventory_date AND w.asdcitemid = c.asdcitemid
)
SELECT week_start_date, count(*) AS rows,
       count(*) FILTER (WHERE coalesce(rw1, 0) = 0) AS w1_missing,
       count(*) FILTER (WHERE coalesce(rw1, 0) = 0 AND w1v <> 0) AS w1_repaired,
       count(*) FILTER (WHERE coalesce(rwtd, 0) = 0) AS wtd_missing,
       count(*) FILTER (WHERE coalesce(rwtd, 0) = 0 AND wtdv <> 0) AS wtd_repaired
FROM r GROUP BY 1

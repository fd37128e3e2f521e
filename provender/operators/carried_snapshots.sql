-- Live snapshots standing for each series and reporting day after carry-forward.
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
)
SELECT inventory_date, trading_partner_number, product_number, last_reported, asdcinventoryid, asdcitemid,
       CAST(inventory_date - last_reported AS INTEGER) AS age_days FROM carried

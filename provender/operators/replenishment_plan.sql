-- Four weeks of demand less balance and open orders, from each item's last day with a known balance.
WITH s AS (
  SELECT *, coalesce(nullif(boh_qty, 0), total_on_hand_qty - commit_qty - unavailable_qty) AS balance
  FROM dc_inv_po WHERE asdcinventoryid NOT IN (SELECT asdcinventoryid FROM dc_inventory_delete)
), c AS (
  SELECT asdcitemid, inventory_date AS last_reported, CAST(balance AS DOUBLE) AS balance,
    CAST(CASE WHEN trim(po1_num, ' ') <> '' THEN coalesce(po1_qty, 0) ELSE 0 END +
         CASE WHEN trim(po2_num, ' ') <> '' THEN coalesce(po2_qty, 0) ELSE 0 END +
         CASE WHEN trim(po3_num, ' ') <> '' THEN coalesce(po3_qty, 0) ELSE 0 END +
         CASE WHEN trim(po4_num, ' ') <> '' THEN coalesce(po4_qty, 0) ELSE 0 END +
         CASE WHEN trim(po5_num, ' ') <> '' THEN coalesce(po5_qty, 0) ELSE 0 END AS DOUBLE) AS on_order,
    coalesce(CAST(list_avg([nullif(week_1_sales, 0), week_2_sales, week_3_sales, week_4_sales, week_5_sales,
      week_6_sales, week_7_sales, week_8_sales, week_9_sales, week_10_sales, week_11_sales, week_12_sales,
      week_13_sales]) AS DOUBLE), 0) AS weekly_demand
  FROM s WHERE balance IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY asdcitemid ORDER BY inventory_date DESC, loaded_at DESC, asdcinventoryid) = 1
), m AS (
  SELECT DISTINCT asdcitemid, coalesce(nullif(extid, ''), 'UNMAPPED') AS product_number,
         coalesce(nullif(dcextid, ''), 'UNMAPPED') AS trading_partner_number FROM dc_item_mapping
)
SELECT asdcitemid, product_number, trading_partner_number, last_reported, balance, on_order, weekly_demand,
       greatest(4 * weekly_demand - balance - on_order, 0) AS order_quantity
FROM c JOIN m USING (asdcitemid) WHERE last_reported >= (SELECT max(inventory_date) FROM dc_inv_po) - 10

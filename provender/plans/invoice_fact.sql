-- Enriched live invoice lines: store, DC and product on the raw keys, the month's landed cost.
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
  GROUP BY 1, 2, 3, 4
)
SELECT r.restaurant_address1, r.restaurant_address2, r.restaurant_city, r.restaurant_state, r.restaurant_zip,
       r.restaurant_country, r.restaurant_state_code, r.restaurant_type,
       r.faf_market AS market_number, r.market_region AS market_name, '' AS market_region,
       r.faf_dash_group AS market_dash_group, r.restaurant_da_id AS restaurant_da_number, r.restaurant_da_name,
       r.restaurant_region, r.restaurant_primary_dc_name, r.restaurant_primary_dc_id,
       tp.trading_partner_type, tp.is_active AS dc_active, tp.trading_partner_par_name AS dc_parent_name,
       tp.trading_partner_name AS dc_name, tp.shipping_city AS dc_city, tp.shipping_state AS dc_state,
       tp.shipping_zip AS dc_zip, tp.shipping_country AS dc_country, tp.shipping_longitude AS dc_longitude,
       tp.shipping_latitude AS dc_latitude, tp.ipc_region, tp.ipc_zone, tp.gln,
       pd.gtin, pd.product_name, pd.net_weight_lb, pd.product_group, pd.category_l1, pd.category_l2,
       pd.category_l3, pd.category_l4, pd.category_l5, pd.product_deleted, pd.product_del_date, pd.inactive_date,
       pd.manufacturer_number, pd.manufacturer_name,
       t.invoice_date, weekofyear(t.invoice_date) AS invoice_week,
       CAST(t.invoice_date - CAST(dayofweek(t.invoice_date) AS INTEGER) AS DATE) AS week_start_date,
       t.invoice_number,
       coalesce(t.delivered_quantity, 0) AS delivered_quantity, coalesce(t.unit_price, 0) AS unit_price,
       coalesce(t.delivered_cost, 0) AS delivered_cost,
       CASE WHEN t.po_number IS NULL OR t.po_number = '' THEN 'UNKNOWN' ELSE t.po_number END AS po_number,
       t.case_multiplier, t.quantityuom AS quantity_uom, t.dc_product_number, t.dc_product_name,
       pd.ipc_pk_qty AS pack_quantity, pd.ipc_pack_size AS pack_size,
       coalesce(c.price, 0.0) AS lcr_delivered_price,
       coalesce(c.price * CAST(t.delivered_quantity AS DOUBLE), 0.0) AS lcr_inventory_value,
       CASE WHEN cm.extid IS NULL OR cm.extid = '' THEN 'UNMAPPED' ELSE cm.extid END AS restaurant_number,
       CASE WHEN im.extid IS NULL OR im.extid = '' THEN 'UNMAPPED' ELSE im.extid END AS product_number,
       CASE WHEN im.dcextid IS NULL OR im.dcextid = '' THEN 'UNMAPPED' ELSE im.dcextid END AS dc_number
FROM dc_invoice_transaction t
JOIN dc_customer_mapping cm ON t.ascustomerid = cm.ascustomerid
JOIN dc_item_mapping im ON t.asdcitemid = im.asdcitemid
LEFT JOIN restaurant_details r ON cm.extid = r.restaurant_number_w_sat
LEFT JOIN product_details pd ON im.extid = pd.product_number
LEFT JOIN trading_partner_details tp ON im.dcextid = tp.trading_partner_number
LEFT JOIN cost c ON c.product_number = pd.product_number AND c.procurer_number = tp.trading_partner_number
                AND c.reporting_month = CAST(date_trunc('month', t.invoice_date) AS DATE)
WHERE NOT EXISTS (SELECT 1 FROM dc_invoice_delete d WHERE d.asinvoiceid = t.asinvoiceid)

-- First and last delivery date and quantity that the open days of each purchase order give.
WITH listed AS (
  SELECT asdcitemid, inventory_date, upper(trim(s.num, ' ')) AS po_number, s.dlv, s.qty
  FROM (SELECT asdcitemid, inventory_date, unnest([
          {'num': po1_num, 'dlv': po1_dlv_date, 'qty': po1_qty}, {'num': po2_num, 'dlv': po2_dlv_date, 'qty': po2_qty},
          {'num': po3_num, 'dlv': po3_dlv_date, 'qty': po3_qty}, {'num': po4_num, 'dlv': po4_dlv_date, 'qty': po4_qty},
          {'num': po5_num, 'dlv': po5_dlv_date, 'qty': po5_qty}]) AS s
        FROM dc_inv_po WHERE asdcinventoryid NOT IN (SELECT asdcinventoryid FROM dc_inventory_delete))
  WHERE trim(s.num, ' ') <> ''
), o AS (
  SELECT asdcitemid, po_number, min(inventory_date) AS first_seen, max(inventory_date) AS last_seen,
         first(dlv ORDER BY inventory_date, dlv) FILTER (dlv IS NOT NULL) AS first_dlv_date,
         first(dlv ORDER BY inventory_date DESC, dlv DESC) FILTER (dlv IS NOT NULL) AS last_dlv_date,
         first(qty ORDER BY inventory_date, qty) FILTER (qty IS NOT NULL) AS first_quantity,
         first(qty ORDER BY inventory_date DESC, qty DESC) FILTER (qty IS NOT NULL) AS last_quantity
  FROM listed GROUP BY ALL
)
SELECT asdcitemid, po_number, first_seen, last_seen, first_dlv_date, last_dlv_date,
       last_dlv_date - first_dlv_date AS slip_days, first_quantity, last_quantity FROM o

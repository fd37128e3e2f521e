-- One balance per DC item and day: the reported one, else stock on hand less committed and unavailable stock.
SELECT asdcitemid, inventory_date, balance FROM (
  SELECT *, coalesce(nullif(boh_qty, 0), total_on_hand_qty - commit_qty - unavailable_qty) AS balance
  FROM dc_inv_po WHERE asdcinventoryid NOT IN (SELECT asdcinventoryid FROM dc_inventory_delete)
) WHERE balance IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY asdcitemid, inventory_date ORDER BY loaded_at DESC, asdcinventoryid) = 1

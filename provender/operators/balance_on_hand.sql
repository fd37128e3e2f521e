-- Balance on hand per snapshot: reported, or on hand less committed and unavailable.
SELECT asdcinventoryid, inventory_date,
       CAST(coalesce(CASE WHEN boh_qty = 0 OR boh_qty IS NULL THEN total_on_hand_qty - commit_qty - unavailable_qty ELSE boh_qty END, 0) AS DOUBLE) AS boh_qty
FROM dc_inventory

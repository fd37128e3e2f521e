-- Latest live snapshot per DC item: greatest date, then latest load, then smallest snapshot id.
SELECT DISTINCT ON (asdcitemid) asdcitemid, asdcinventoryid, inventory_date, loaded_at, total_on_hand_qty, boh_qty
FROM dc_inventory s
WHERE NOT EXISTS (SELECT 1 FROM dc_inventory_delete d WHERE d.asdcinventoryid = s.asdcinventoryid)
ORDER BY asdcitemid, inventory_date DESC, loaded_at DESC, asdcinventoryid ASC

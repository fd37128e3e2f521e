-- Live stock snapshots: item crosswalk row, no tombstone, keyed by product and DC.
SELECT s.asdcinventoryid, s.asdcitemid, s.inventory_date,
       CASE WHEN im.extid IS NULL OR im.extid = '' THEN 'UNMAPPED' ELSE im.extid END AS product_number,
       CASE WHEN im.dcextid IS NULL OR im.dcextid = '' THEN 'UNMAPPED' ELSE im.dcextid END AS trading_partner_number
FROM dc_inventory s
JOIN dc_item_mapping im ON s.asdcitemid = im.asdcitemid
WHERE NOT EXISTS (SELECT 1 FROM dc_inventory_delete d WHERE d.asdcinventoryid = s.asdcinventoryid)

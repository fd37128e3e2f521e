-- Feed ids with no crosswalk row, or with a blank mapped key, and how many fact rows carry them.
WITH c AS (SELECT ascustomerid AS id, bool_or(extid IS NULL OR extid = '') AS blank FROM dc_customer_mapping GROUP BY 1),
     i AS (SELECT asdcitemid AS id, bool_or(extid IS NULL OR extid = '' OR dcextid IS NULL OR dcextid = '') AS blank
           FROM dc_item_mapping GROUP BY 1),
     g AS (
       SELECT 'invoice_customer' AS feed, f.ascustomerid AS feed_id, count(*) AS fact_rows, any_value(c.blank) AS blank,
              bool_or(c.id IS NOT NULL) AS mapped
       FROM dc_invoice_transaction f LEFT JOIN c ON f.ascustomerid = c.id GROUP BY 1, 2
       UNION ALL
       SELECT 'invoice_item', f.asdcitemid, count(*), any_value(i.blank), bool_or(i.id IS NOT NULL)
       FROM dc_invoice_transaction f LEFT JOIN i ON f.asdcitemid = i.id GROUP BY 1, 2
       UNION ALL
       SELECT 'snapshot_item', f.asdcitemid, count(*), any_value(i.blank), bool_or(i.id IS NOT NULL)
       FROM dc_inventory f LEFT JOIN i ON f.asdcitemid = i.id GROUP BY 1, 2
     )
SELECT feed, feed_id, CASE WHEN NOT mapped THEN 'unmapped' ELSE 'blank' END AS problem, fact_rows
FROM g WHERE NOT mapped OR blank

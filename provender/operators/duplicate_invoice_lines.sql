-- Invoice line ids with two or more rows and how their copies differ.
SELECT asinvoiceid, count(*) AS row_count, count(DISTINCT loaded_at) AS versions,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM dc_invoice_transaction x WHERE x.asinvoiceid IS NOT DISTINCT FROM t.asinvoiceid)) = 1
         AS identical,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       count(DISTINCT coalesce(CAST(delivered_quantity AS VARCHAR), '<null>')) > 1 AS quantity_changed
FROM dc_invoice_transaction t
GROUP BY asinvoiceid HAVING count(*) >= 2

-- Match statistics of each tombstone table against its fact table.
WITH it AS (SELECT asinvoiceid AS id, count(*) AS n FROM dc_invoice_delete GROUP BY 1),
     ix AS (SELECT asinvoiceid AS id, count(*) AS r FROM dc_invoice_transaction GROUP BY 1),
     st AS (SELECT asdcinventoryid AS id, count(*) AS n FROM dc_inventory_delete GROUP BY 1),
     sx AS (SELECT asdcinventoryid AS id, count(*) AS r FROM dc_inventory GROUP BY 1)
SELECT 'invoice' AS target, CAST(sum(n) AS BIGINT) AS tombstone_rows, count(*) AS distinct_ids,
       count(r) AS matched_ids, count(*) - count(r) AS unmatched_ids, count(*) FILTER (WHERE n >= 2) AS repeated_ids,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS fact_rows_removed
FROM it LEFT JOIN ix ON it.id = ix.id
UNION ALL
SELECT 'snapshot', CAST(sum(n) AS BIGINT), count(*), count(r), count(*) - count(r), count(*) FILTER (WHERE n >= 2),
       CAST(coalesce(sum(r), 0) AS BIGINT)
FROM st LEFT JOIN sx ON st.id = sx.id

-- Live lines whose robust z-score of unit price within their DC item exceeds 3.5.
WITH l AS (
  SELECT t.asinvoiceid, t.asdcitemid, CAST(t.unit_price AS DOUBLE) AS p
  FROM dc_invoice_transaction t
  JOIN dc_customer_mapping cm ON t.ascustomerid = cm.ascustomerid
  JOIN dc_item_mapping im ON t.asdcitemid = im.asdcitemid
  WHERE NOT EXISTS (SELECT 1 FROM dc_invoice_delete d WHERE d.asinvoiceid = t.asinvoiceid) AND t.unit_price IS NOT NULL
), m AS (SELECT asdcitemid, quantile_cont(p, 0.5) AS med FROM l GROUP BY 1),
   a AS (SELECT l.asdcitemid, quantile_cont(abs(l.p - m.med), 0.5) AS mad FROM l JOIN m USING (asdcitemid) GROUP BY 1),
   z AS (
     SELECT l.asinvoiceid, l.asdcitemid, l.p AS unit_price, m.med AS median_price,
            CASE WHEN a.mad <> 0 THEN (l.p - m.med) / (1.4826 * a.mad) END AS z
     FROM l JOIN m USING (asdcitemid) JOIN a USING (asdcitemid)
   )
SELECT * FROM z WHERE abs(z) > 3.5

-- Exponentially smoothed (alpha 0.3) weekly quantity per DC item, missing weeks as 0, by recursion.
WITH RECURSIVE w AS (
  SELECT asdcitemid, CAST(invoice_date - CAST(dayofweek(invoice_date) AS INTEGER) AS DATE) AS wk,
         coalesce(sum(delivered_quantity), 0)::DOUBLE AS q
  FROM dc_invoice_transaction t
  WHERE asdcitemid IS NOT NULL AND invoice_date IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM dc_invoice_delete d WHERE d.asinvoiceid = t.asinvoiceid)
  GROUP BY 1, 2
), b AS (SELECT asdcitemid, min(wk) AS f, max(wk) AS l FROM w GROUP BY 1),
   s AS (
     SELECT b.asdcitemid, CAST(g.wk AS DATE) AS week_start_date, coalesce(w.q, 0.0) AS quantity,
            row_number() OVER (PARTITION BY b.asdcitemid ORDER BY g.wk) - 1 AS i
     FROM b, LATERAL (SELECT unnest(generate_series(b.f, b.l, INTERVAL 7 DAY)) AS wk) g
     LEFT JOIN w ON w.asdcitemid = b.asdcitemid AND w.wk = CAST(g.wk AS DATE)
   ),
   r AS (
     SELECT asdcitemid, week_start_date, quantity, i, quantity AS smoothed FROM s WHERE i = 0
     UNION ALL
     SELECT s.asdcitemid, s.week_start_date, s.quantity, s.i, 0.3 * s.quantity + 0.7 * r.smoothed
     FROM r JOIN s ON s.asdcitemid = r.asdcitemid AND s.i = r.i + 1
   )
SELECT asdcitemid, week_start_date, quantity, smoothed FROM r

-- A first empty day is one without an empty day at most 10 days before it with nothing else in between.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY asdcitemid ORDER BY inventory_date) AS n FROM item_days
), linked AS (
  SELECT b.*, a.balance <= 0 AND b.inventory_date - a.inventory_date <= 10 AS after_empty
  FROM d b LEFT JOIN d a ON a.asdcitemid = b.asdcitemid AND a.n = b.n - 1
), firsts AS (
  SELECT asdcitemid, n, inventory_date FROM linked WHERE balance <= 0 AND NOT coalesce(after_empty, false)
), ends AS (
  SELECT f.asdcitemid, f.inventory_date AS start_date, min(e.n) AS n
  FROM firsts f JOIN d e ON e.asdcitemid = f.asdcitemid AND e.n >= f.n AND e.balance <= 0
  LEFT JOIN linked x ON x.asdcitemid = e.asdcitemid AND x.n = e.n + 1
  WHERE x.n IS NULL OR x.balance > 0 OR NOT x.after_empty
  GROUP BY ALL
)
SELECT s.asdcitemid, s.start_date, e.inventory_date AS last_out_date,
       CASE WHEN x.inventory_date - e.inventory_date <= 10 THEN x.inventory_date END AS back_date,
       CAST(e.inventory_date - s.start_date + 1 AS INTEGER) AS days_out
FROM ends s JOIN d e ON e.asdcitemid = s.asdcitemid AND e.n = s.n
LEFT JOIN d x ON x.asdcitemid = s.asdcitemid AND x.n = s.n + 1

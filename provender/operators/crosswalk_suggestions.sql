-- Compares every name of an unmapped item with every product name, word set by word set.
WITH i AS (
  SELECT DISTINCT asdcitemid, list_distinct(list_filter(string_split(lower(dc_product_name), ' '), lambda w: w <> '')) AS a
  FROM dc_invoice_transaction
  WHERE asdcitemid IS NOT NULL AND asdcitemid NOT IN (SELECT asdcitemid FROM dc_item_mapping WHERE extid <> '')
), p AS (
  SELECT DISTINCT product_number, list_distinct(list_filter(string_split(lower(product_name), ' '), lambda w: w <> '')) AS b
  FROM product_details WHERE product_number IS NOT NULL
), s AS (
  SELECT asdcitemid, product_number,
         max(len(list_intersect(a, b)) / len(list_distinct(list_concat(a, b)))) AS score
  FROM i, p WHERE len(a) > 0 AND len(b) > 0 GROUP BY ALL
)
SELECT asdcitemid, CAST(row_number() OVER (PARTITION BY asdcitemid ORDER BY score DESC, product_number) AS INTEGER) AS rank,
       product_number, score
FROM s WHERE score >= 0.5 QUALIFY rank <= 3

-- Mean contract price of each DC's and category's lines on their latest invoice date.
WITH m AS (
  SELECT dc_number, category_l4, max(invoice_date) AS d
  FROM invoice_fact
  WHERE invoice_date >= DATE '2018-01-01' AND dc_number IS NOT NULL AND category_l4 IS NOT NULL
  GROUP BY 1, 2
)
SELECT f.dc_number, f.dc_name, f.category_l4, avg(f.lcr_delivered_price) AS cogs
FROM invoice_fact f
JOIN m ON f.dc_number = m.dc_number AND f.category_l4 = m.category_l4 AND f.invoice_date = m.d
WHERE f.dc_number NOT LIKE '%RE%'
GROUP BY 1, 2, 3

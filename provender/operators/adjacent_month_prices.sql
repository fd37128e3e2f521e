-- Price groups of a priced month, the next month and the previous month (0 when absent).
WITH g AS (
  SELECT procurer_number AS buyer_number, product_number,
         CAST(date_trunc('month', start_date) AS DATE) AS reporting_month, currency,
         sum(delivered_price)::DOUBLE / nullif(count(delivered_price), 0) AS price
  FROM contract_pricing_ew
  GROUP BY 1, 2, 3, 4
), k AS (
  SELECT * FROM g WHERE buyer_number IS NOT NULL AND product_number IS NOT NULL AND reporting_month IS NOT NULL
)
SELECT c.buyer_number, c.product_number, c.reporting_month,
       coalesce(c.price, 0) AS price, coalesce(n.price, 0) AS price_nm, coalesce(p.price, 0) AS price_pm
FROM k c
LEFT JOIN k n ON n.buyer_number = c.buyer_number AND n.product_number = c.product_number
             AND n.reporting_month = CAST(c.reporting_month + INTERVAL 1 MONTH AS DATE)
LEFT JOIN k p ON p.buyer_number = c.buyer_number AND p.product_number = c.product_number
             AND p.reporting_month = CAST(c.reporting_month - INTERVAL 1 MONTH AS DATE)

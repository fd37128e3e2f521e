-- Month-over-month change of the monthly delivered price, skipping months without a price.
WITH g AS (
  SELECT procurer_number AS buyer_number, product_number, currency,
         CAST(date_trunc('month', start_date) AS DATE) AS reporting_month,
         sum(delivered_price)::DOUBLE / nullif(count(delivered_price), 0) AS price
  FROM contract_pricing_ew
  GROUP BY 1, 2, 3, 4
), k AS (
  SELECT * FROM g WHERE buyer_number IS NOT NULL AND product_number IS NOT NULL AND reporting_month IS NOT NULL
                    AND currency IS NOT NULL AND price IS NOT NULL
)
SELECT c.buyer_number, c.product_number, c.currency, c.reporting_month, c.price,
       p.reporting_month AS prev_month, p.price AS prev_price, c.price - p.price AS change
FROM k c
LEFT JOIN k p ON p.buyer_number = c.buyer_number AND p.product_number = c.product_number AND p.currency = c.currency
             AND p.reporting_month = (SELECT max(x.reporting_month) FROM k x
                                      WHERE x.buyer_number = c.buyer_number AND x.product_number = c.product_number
                                        AND x.currency = c.currency AND x.reporting_month < c.reporting_month)

-- Mean of the distinct landed costs (NULL as 0) per buyer, known product, month and currency.
SELECT procurer_number, product_number, reporting_month, currency,
       sum(landed)::DOUBLE / count(landed) AS contract_delivered_price
FROM (
  SELECT DISTINCT p.procurer_number, k.product_number,
         CAST(date_trunc('month', p.start_date) AS DATE) AS reporting_month, p.currency,
         coalesce(p.landed_cost_total, 0) AS landed
  FROM contract_pricing_ew p
  LEFT JOIN (SELECT DISTINCT product_number FROM product_details) k ON p.product_number = k.product_number
) x
GROUP BY procurer_number, product_number, reporting_month, currency

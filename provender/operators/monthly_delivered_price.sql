-- Plain mean of delivered price per buyer, product, month and currency.
SELECT procurer_number AS buyer_number, product_number,
       CAST(date_trunc('month', start_date) AS DATE) AS reporting_month, currency,
       sum(delivered_price)::DOUBLE / nullif(count(delivered_price), 0) AS contract_delivered_price
FROM contract_pricing_ew
GROUP BY 1, 2, 3, 4

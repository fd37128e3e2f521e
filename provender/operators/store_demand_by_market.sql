-- Monthly quantity and distinct stores per parent market and level-4 category.
SELECT CASE WHEN market_number = '' THEN '' ELSE replace(market_number, right(market_number, 2), '-0') END
         AS parent_market,
       category_l4, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       sum(delivered_quantity)::DOUBLE AS quantity, count(DISTINCT restaurant_number) AS stores
FROM invoice_fact WHERE invoice_date IS NOT NULL AND market_number IS NOT NULL
GROUP BY 1, 2, 3

-- Monthly quantity, cost, contract value, lines and distinct stores per DC and level-4 category.
SELECT dc_number, category_l4, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       sum(delivered_quantity)::DOUBLE AS quantity, sum(delivered_cost)::DOUBLE AS cost,
       sum(lcr_inventory_value) AS contract_value, count(*) AS rows, count(DISTINCT restaurant_number) AS stores
FROM invoice_fact WHERE invoice_date IS NOT NULL
GROUP BY 1, 2, 3

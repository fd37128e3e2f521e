-- Monthly quantity, spend, distinct items and distinct invoices per store and DC.
SELECT restaurant_number, dc_number, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
       sum(delivered_quantity)::DOUBLE AS quantity, sum(delivered_cost)::DOUBLE AS spend,
       count(DISTINCT product_number) AS items, count(DISTINCT invoice_number) AS invoices
FROM invoice_fact WHERE invoice_date IS NOT NULL
GROUP BY 1, 2, 3

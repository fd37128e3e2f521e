-- Share of invoice lines and cost that carry a contract price, per DC and month.
SELECT dc_number, month, rows, priced_rows, priced_rows::DOUBLE / rows AS priced_share,
       CASE WHEN c <> 0 THEN coalesce(pc, 0)::DOUBLE / c::DOUBLE END AS cost_share
FROM (
  SELECT dc_number, CAST(date_trunc('month', invoice_date) AS DATE) AS month, count(*) AS rows,
         count(*) FILTER (WHERE lcr_delivered_price <> 0) AS priced_rows,
         sum(delivered_cost) FILTER (WHERE lcr_delivered_price <> 0) AS pc, sum(delivered_cost) AS c
  FROM invoice_fact WHERE invoice_date IS NOT NULL
  GROUP BY 1, 2
) g

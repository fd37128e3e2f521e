-- Mean delivered price on each buyer's and category's latest pricing date, sellers filtered afterwards.
WITH m AS (
  SELECT buyer_number, category_l4, max(pricing_start_date) AS d
  FROM contract_pricing_ew_mvw
  WHERE pricing_start_date >= DATE '2018-01-01' AND buyer_number IS NOT NULL AND category_l4 IS NOT NULL
  GROUP BY 1, 2
)
SELECT c.buyer_number, c.buyer_name, c.category_l4,
       sum(c.delivered_price)::DOUBLE / nullif(count(c.delivered_price), 0) AS fob
FROM contract_pricing_ew_mvw c
JOIN m ON c.buyer_number = m.buyer_number AND c.category_l4 = m.category_l4 AND c.pricing_start_date = m.d
WHERE c.seller_number NOT LIKE '%RE%'
GROUP BY 1, 2, 3

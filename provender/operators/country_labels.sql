-- Operator label and base currency per trading partner by shipping country.
SELECT trading_partner_number, shipping_country,
       CASE WHEN shipping_country = 'CANADA' THEN 'OPERATOR CANADA' ELSE 'OPERATOR USA' END AS operator,
       CASE WHEN shipping_country = 'CANADA' THEN 'CAD' ELSE 'USD' END AS unit_base_currency
FROM trading_partner_details

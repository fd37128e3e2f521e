-- Distinct parent market codes and names of operating US and Canadian stores with a primary DC.
SELECT DISTINCT faf_market AS market_number, market_region AS market_name
FROM restaurant_details
WHERE restaurant_country IN ('UNITED STATES', 'CANADA') AND faf_market LIKE '%-0%'
  AND restaurant_status = 'Open and Operating' AND restaurant_primary_dc_id IS NOT NULL

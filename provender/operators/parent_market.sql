-- Parent market of each distinct store market code: its last two characters replaced by '-0'.
SELECT DISTINCT faf_market AS market_number,
       CASE WHEN faf_market = '' THEN '' ELSE replace(faf_market, right(faf_market, 2), '-0') END AS parent_market
FROM restaurant_details
WHERE faf_market IS NOT NULL

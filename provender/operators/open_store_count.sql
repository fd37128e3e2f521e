-- Open US and Canadian stores per primary DC and market key (market code from its third character).
SELECT restaurant_primary_dc_id AS dc_number, substring(faf_market, 3) AS mkt_key,
       count(restaurant_number_w_sat) AS store_count
FROM restaurant_details
WHERE restaurant_status LIKE '%Open%' AND restaurant_country IN ('UNITED STATES', 'CANADA')
GROUP BY 1, 2

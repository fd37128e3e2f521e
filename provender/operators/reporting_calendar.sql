-- Reporting days of the raw snapshot feed with latest-day, month-end and week-start flags.
SELECT c.inventory_date, l.latest_inventory_date,
       CASE WHEN c.inventory_date = l.latest_inventory_date THEN 'Y' ELSE 'N' END AS latest_day,
       CASE WHEN c.inventory_date = last_day(c.inventory_date) THEN 'Y' ELSE 'N' END AS month_end,
       CAST(c.inventory_date - CAST(dayofweek(c.inventory_date) AS INTEGER) AS DATE) AS week_start_date
FROM (SELECT DISTINCT inventory_date FROM dc_inventory WHERE inventory_date IS NOT NULL) c
CROSS JOIN (SELECT max(inventory_date) AS latest_inventory_date FROM dc_inventory) l

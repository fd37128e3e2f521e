-- DC items with at least 1% of their DC's positive invoiced quantity, with the exact share.
WITH live AS (SELECT * FROM live_invoices WHERE delivered_quantity > 0),
     i AS (SELECT dc_number, asdcitemid, sum(delivered_quantity) AS q FROM live GROUP BY 1, 2),
     d AS (SELECT dc_number, sum(q) AS t FROM i GROUP BY 1)
SELECT i.dc_number, i.asdcitemid, i.q::DOUBLE / d.t::DOUBLE AS share_est
FROM i JOIN d ON i.dc_number = d.dc_number
WHERE i.q::DOUBLE / d.t::DOUBLE >= 0.01

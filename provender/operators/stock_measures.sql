-- Zero-filled stock measures and renamed purchase-order slots per snapshot.
SELECT asdcinventoryid,
       CAST(coalesce(week_2_sales, 0) AS DOUBLE) AS week_2_sales,
       CAST(coalesce(week_3_sales, 0) AS DOUBLE) AS week_3_sales,
       CAST(coalesce(week_4_sales, 0) AS DOUBLE) AS week_4_sales,
       CAST(coalesce(week_5_sales, 0) AS DOUBLE) AS week_5_sales,
       CAST(coalesce(week_6_sales, 0) AS DOUBLE) AS week_6_sales,
       CAST(coalesce(week_7_sales, 0) AS DOUBLE) AS week_7_sales,
       CAST(coalesce(week_8_sales, 0) AS DOUBLE) AS week_8_sales,
       CAST(coalesce(week_9_sales, 0) AS DOUBLE) AS week_9_sales,
       CAST(coalesce(week_10_sales, 0) AS DOUBLE) AS week_10_sales,
       CAST(coalesce(week_11_sales, 0) AS DOUBLE) AS week_11_sales,
       CAST(coalesce(week_12_sales, 0) AS DOUBLE) AS week_12_sales,
       CAST(coalesce(week_13_sales, 0) AS DOUBLE) AS week_13_sales,
       CAST(coalesce(total_on_hand_qty, 0) AS DOUBLE) AS total_on_hand_qty,
       CAST(coalesce(boh_cs_store, 0) AS DOUBLE) AS boh_cs_store,
       CAST(coalesce(commit_qty, 0) AS DOUBLE) AS commit_qty,
       CAST(coalesce(adjustments, 0) AS DOUBLE) AS adjustments,
       CAST(coalesce(unavailable_qty, 0) AS DOUBLE) AS unavailable_qty,
       CAST(coalesce(days_on_hand, 0) AS DOUBLE) AS days_on_hand,
       CAST(coalesce(days_on_hand_on_order, 0) AS DOUBLE) AS days_on_hand_on_order,
       CAST(coalesce(days_until_appt, 0) AS DOUBLE) AS days_until_appt,
       CAST(coalesce(doh_days_until_appt, 0) AS DOUBLE) AS doh_days_until_appt,
       CAST(coalesce(total_on_order, 0) AS DOUBLE) AS total_on_order,
       CAST(coalesce(total_rcvd_wtd, 0) AS DOUBLE) AS total_rcvd_wtd,
       CAST(coalesce(last_rcvd_qty, 0) AS DOUBLE) AS last_rcvd_qty,
       po1_num AS po1_number,
       CAST(coalesce(po1_qty, 0) AS DOUBLE) AS po1_quantity,
       po1_req_date,
       po1_dlv_date,
       po2_num AS po2_number,
       CAST(coalesce(po2_qty, 0) AS DOUBLE) AS po2_quantity,
       po2_req_date,
       po2_dlv_date,
       po3_num AS po3_number,
       CAST(coalesce(po3_qty, 0) AS DOUBLE) AS po3_quantity,
       po3_req_date,
       po3_dlv_date,
       po4_num AS po4_number,
       CAST(coalesce(po4_qty, 0) AS DOUBLE) AS po4_quantity,
       po4_req_date,
       po4_dlv_date,
       po5_num AS po5_number,
       CAST(coalesce(po5_qty, 0) AS DOUBLE) AS po5_quantity,
       po5_req_date,
       po5_dlv_date,
       last_rcvd_date,
       last_rcvd_trx_date,
       inventory_status,
       max_allowed_qty,
       number_of_stores
FROM dc_inventory

-- uses: landed_values
SELECT file_name,
    i[list_position(names, 'order_id')] AS order_id,
    f[list_position(names, 'order_date_dateorders')] AS order_date_dateorders,
    f[list_position(names, 'shipping_date_dateorders')] AS shipping_date_dateorders,
    f[list_position(names, 'order_status')] AS order_status,
    try_cast(i[list_position(names, 'order_item_quantity')] AS INT) AS order_item_quantity,
    d[list_position(names, 'order_item_total')] AS order_item_total,
    d[list_position(names, 'sales')] AS sales,
    d[list_position(names, 'order_profit_per_order')] AS order_profit_per_order,
    f[list_position(names, 'shipping_mode')] AS shipping_mode,
    try_cast(i[list_position(names, 'days_for_shipping_real')] AS INT) AS days_for_shipping_real,
    try_cast(i[list_position(names, 'days_for_shipment_scheduled')] AS INT) AS days_for_shipment_scheduled,
    f[list_position(names, 'delivery_status')] AS delivery_status,
    try_cast(i[list_position(names, 'late_delivery_risk')] AS INT) AS late_delivery_risk,
    f[list_position(names, 'category_name')] AS category_name,
    f[list_position(names, 'department_name')] AS department_name,
    f[list_position(names, 'product_name')] AS product_name,
    d[list_position(names, 'product_price')] AS product_price,
    i[list_position(names, 'customer_id')] AS customer_id,
    f[list_position(names, 'customer_country')] AS customer_country,
    f[list_position(names, 'customer_state')] AS customer_state,
    f[list_position(names, 'customer_city')] AS customer_city
FROM landed_values WHERE entity = 'procurement'

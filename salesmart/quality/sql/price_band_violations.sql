SELECT order_item_id, order_id, product_id, unit_price, price AS list_price,
       if(unit_price < price, 'below', 'above') AS side
FROM silver_order_items
JOIN silver_products USING (product_id)
WHERE unit_price NOT BETWEEN 0.949 * price AND 1.001 * price

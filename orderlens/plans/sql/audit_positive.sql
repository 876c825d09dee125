-- Non-null prices and quantities at most zero.
SELECT 'products' AS table_name, 'unit_price' AS column_name, COUNT(*) FILTER (WHERE unit_price <= 0) AS violations FROM products
UNION ALL SELECT 'order_items', 'quantity', COUNT(*) FILTER (WHERE quantity <= 0) FROM order_items

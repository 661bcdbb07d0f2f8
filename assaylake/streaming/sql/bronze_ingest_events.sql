SELECT 'orders' AS feed, * FROM @column_summary{raw_orders}
UNION ALL SELECT 'order_items', * FROM @column_summary{raw_order_items}
UNION ALL SELECT 'order_payments', * FROM @column_summary{raw_order_payments}
UNION ALL SELECT 'order_reviews', * FROM @column_summary{raw_order_reviews}

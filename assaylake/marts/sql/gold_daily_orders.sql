WITH @archive, @core_marts
SELECT * FROM daily_orders

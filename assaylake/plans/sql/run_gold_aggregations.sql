WITH @archive, @core_marts, @mart_checks,
coverage(asset, row_count, orders_counted, first_date, last_date) AS (
    SELECT 'gold.daily_orders', count(*), coalesce(sum(order_count), 0)::BIGINT, min(order_date), max(order_date)
    FROM daily_orders
    UNION ALL
    SELECT 'gold.delivery_performance', count(*), coalesce(sum(delivered_orders), 0)::BIGINT,
           min(week_start)::DATE, max(week_start)::DATE
    FROM delivery_performance
)
SELECT * FROM coverage JOIN @gate_status{mart_checks} USING (asset)

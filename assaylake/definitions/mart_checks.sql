daily_figures AS (
    SELECT 'row_count_not_empty', 'critical', 1, @row_count{>= 1} FROM daily_orders
    UNION ALL SELECT 'order_date_not_null', 'critical', 1, @rows_meet{order_date IS NOT NULL} FROM daily_orders
    UNION ALL SELECT 'order_count_non_negative', 'critical', 1, @rows_meet{order_count >= 0} FROM daily_orders
    UNION ALL SELECT 'natural_key_unique', 'critical', 1,
                     @rows_meet{copies = 1} FROM (@copies_of{order_date, order_status} FROM daily_orders)
),
weekly_figures AS (
    SELECT 'row_count_not_empty', 'critical', 1, @row_count{>= 1} FROM delivery_performance
    UNION ALL SELECT 'week_start_not_null', 'critical', 1, @rows_meet{week_start IS NOT NULL} FROM delivery_performance
    UNION ALL SELECT 'week_start_unique', 'critical', 1,
                     @rows_meet{copies = 1} FROM (@copies_of{week_start} FROM delivery_performance)
    UNION ALL SELECT 'delivered_orders_non_negative', 'critical', 1,
                     @rows_meet{delivered_orders >= 0} FROM delivery_performance
    UNION ALL SELECT 'avg_delivery_plausible', 'warning', 0.99,
                     @rows_meet{avg_days_to_delivery BETWEEN 0 AND 90} FROM delivery_performance
    UNION ALL SELECT 'p95_delivery_plausible', 'warning', 0.99,
                     @rows_meet{p95_days_to_delivery BETWEEN 0 AND 120} FROM delivery_performance
),
mart_figures AS (
    SELECT 'gold.daily_orders', * FROM daily_figures UNION ALL SELECT 'gold.delivery_performance', * FROM weekly_figures
),
mart_checks AS @verdicts{mart_figures}

WITH sent_orders AS @through_csv{raw_orders},
sent_items AS @through_csv{raw_order_items},
sent_payments AS @through_csv{raw_order_payments},
sent_reviews AS @through_csv{raw_order_reviews},
@silver_facts, @fact_checks, @all_events
SELECT asset, count(feed) AS bronze_rows, count(reason) AS quarantined_rows,
       count(DISTINCT key) FILTER (reason IS NULL) AS silver_rows, n_critical_failed, n_warning_failed, status
FROM @gate_status{fact_checks}
LEFT JOIN all_events ON asset = 'silver.fact_' || feed
GROUP BY ALL

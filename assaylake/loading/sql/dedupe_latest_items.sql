SELECT *, count(*) OVER (PARTITION BY order_id, order_item_id) AS versions
FROM raw_order_items
QUALIFY versions = row_number() OVER (
    PARTITION BY order_id, order_item_id
    ORDER BY ingestion_ts, source_file, product_id NULLS FIRST, seller_id NULLS FIRST, shipping_limit_date NULLS FIRST,
             price NULLS FIRST, freight_value NULLS FIRST
)

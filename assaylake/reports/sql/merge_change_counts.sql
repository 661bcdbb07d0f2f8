WITH @archive,
batches AS (SELECT *, ingestion_ts::DATE AS batch_date FROM typed_items),
merged AS (
    SELECT arrival,
           to_json(struct_pack(product_id, seller_id, shipping_limit_date, price, freight_value))::VARCHAR AS content,
           lag(content) OVER (PARTITION BY order_id, order_item_id ORDER BY batch_date) AS stored
    FROM (FROM batches @last_valid_per{order_id, order_item_id, batch_date})
),
daily AS (
    SELECT batch_date, count(*) AS input_rows, count(reason) AS quarantined,
           count(*) FILTER (reason IS NULL AND content IS NULL) AS superseded,
           count(content) FILTER (stored IS NULL) AS inserted,
           count(*) FILTER (content != stored) AS updated, count(*) FILTER (content = stored) AS unchanged
    FROM batches LEFT JOIN merged USING (arrival)
    GROUP BY batch_date
)
SELECT *, (sum(inserted) OVER (ORDER BY batch_date))::BIGINT AS silver_rows FROM daily

"""Registry of the streams that read from bronze alongside the event job, keyed by output table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql.streaming import StreamingQuery

from assaylake.lakehouse import Lakehouse
from assaylake.streaming.daily_orders import maintain_daily_orders
from assaylake.streaming.enriched_items import enrich_items
from assaylake.streaming.redeliveries import drop_redeliveries
from assaylake.streaming.reject_rates import watch_reject_rates
from assaylake.streaming.reviewed_deliveries import pair_reviews_with_deliveries
from assaylake.streaming.transitions import log_transitions
from assaylake.streaming.unpaid_orders import watch_unpaid_orders

# Each function takes a lakehouse and a trigger interval, or None to process the available data and stop.
STREAMS: dict[str, Callable[[Lakehouse, str | None], StreamingQuery]] = {
    "daily_orders_live": maintain_daily_orders,
    "order_items_distinct": drop_redeliveries,
    "order_items_enriched": enrich_items,
    "order_transitions": log_transitions,
    "reject_rates": watch_reject_rates,
    "reviewed_deliveries": pair_reviews_with_deliveries,
    "unpaid_orders": watch_unpaid_orders,
}

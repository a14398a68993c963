"""Structured Streaming jobs that incrementally update warehouse tables as source rows arrive.

Each takes streaming DataFrames in a source table's declared schema and returns the running query.
Usage can be reported years late, so no job uses a watermark. Results do not depend on arrival
order or restarts.
"""

from tantiem.streaming.feed import distinct_feed_lines, store_distinct_feed_lines
from tantiem.streaming.holders import (
    holder_totals,
    latest_holder_snapshots,
    maintain_holder_snapshots,
    maintain_holder_totals,
)
from tantiem.streaming.payments import (
    extend_payment_fact,
    store_payment_usages,
    unplaced_payments,
)
from tantiem.streaming.reservations import pair_reservations, reservations_with_reports
from tantiem.streaming.runtime import StreamOptions, read_arrivals
from tantiem.streaming.usage import maintain_usage_weeks, usage_weeks

__all__ = [
    "StreamOptions",
    "distinct_feed_lines",
    "extend_payment_fact",
    "holder_totals",
    "latest_holder_snapshots",
    "maintain_holder_snapshots",
    "maintain_holder_totals",
    "maintain_usage_weeks",
    "pair_reservations",
    "read_arrivals",
    "reservations_with_reports",
    "store_distinct_feed_lines",
    "store_payment_usages",
    "unplaced_payments",
    "usage_weeks",
]

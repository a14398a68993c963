"""Reports on the star schema.

A report reads the stored facts and dimensions if it is given a ``warehouse_dir``, and otherwise
builds what it needs from the sources. Facts are aggregated before dimensions are joined, and
dimensions are deduplicated on the join key, so duplicate dimension rows never inflate amounts.
"""

from tantiem.reports.estimates import (
    approx_amount_quantiles,
    approx_frequent_works,
    approx_reach,
)
from tantiem.reports.holders import (
    earnings_concentration,
    holder_statements,
    holder_year_change,
    member_earnings_by_region,
    payments_to_flagged_holders,
)
from tantiem.reports.reservations import reservation_ageing, reservation_balance
from tantiem.reports.settlement import (
    analogy_funding,
    area_right_rollup,
    event_totals,
    mandate_earnings,
    society_flows,
)
from tantiem.reports.usage import (
    country_usage_by_quarter,
    payout_delay,
    production_earnings,
)
from tantiem.reports.works import (
    earnings_by_grade_as_of,
    top_works_by_area,
    work_change_history,
    work_earnings_all_sources,
)

__all__ = [
    "analogy_funding",
    "approx_amount_quantiles",
    "approx_frequent_works",
    "approx_reach",
    "area_right_rollup",
    "country_usage_by_quarter",
    "earnings_by_grade_as_of",
    "earnings_concentration",
    "event_totals",
    "holder_statements",
    "holder_year_change",
    "mandate_earnings",
    "member_earnings_by_region",
    "payments_to_flagged_holders",
    "payout_delay",
    "production_earnings",
    "reservation_ageing",
    "reservation_balance",
    "society_flows",
    "top_works_by_area",
    "work_change_history",
    "work_earnings_all_sources",
]

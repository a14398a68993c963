"""Data quality checks that find source defects and measure their impact on fact table amounts."""

from tantiem.audits.case import audit_case_blind_load
from tantiem.audits.coverage import catalogue_split_check, unpaid_usage
from tantiem.audits.feed import feed_match_rates, unmatched_feed_works
from tantiem.audits.keys import audit_orphan_keys, check_unique_keys
from tantiem.audits.lines import audit_repeated_payments, audit_share_totals
from tantiem.audits.profile import profile_sources
from tantiem.audits.reconciliation import (
    reconcile_deductions,
    reconcile_payment_load,
    reconcile_reservation_load,
)
from tantiem.audits.values import (
    audit_commission_conflicts,
    audit_grade_case,
    audit_unconvertible_values,
)

__all__ = [
    "audit_case_blind_load",
    "audit_commission_conflicts",
    "audit_grade_case",
    "audit_orphan_keys",
    "audit_repeated_payments",
    "audit_share_totals",
    "audit_unconvertible_values",
    "catalogue_split_check",
    "check_unique_keys",
    "feed_match_rates",
    "profile_sources",
    "reconcile_deductions",
    "reconcile_payment_load",
    "reconcile_reservation_load",
    "unmatched_feed_works",
    "unpaid_usage",
]

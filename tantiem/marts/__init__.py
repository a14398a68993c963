"""Staging, dimension and fact tables, each built from the sources as a DataFrame."""

from tantiem.marts.catalogue import catalogue_work_profile
from tantiem.marts.codes import (
    dim_area,
    dim_code_lists,
    dim_country,
    dim_mandate,
    dim_society,
)
from tantiem.marts.facts import fact_payments, fact_reservations
from tantiem.marts.feed import fact_feed_payments, feed_holder_map, feed_work_map
from tantiem.marts.holders import dim_rights_holder, dim_rights_holder_name
from tantiem.marts.members import (
    member_address,
    member_identity,
    member_status,
    repeated_member_numbers,
    stg_member,
)
from tantiem.marts.productions import dim_production
from tantiem.marts.runs import (
    dim_code_group,
    dim_distribution,
    dim_process,
    feed_distribution,
    feed_process,
)
from tantiem.marts.staging import (
    stg_commission,
    stg_completed_process,
    stg_deduction_shares,
    stg_report_process,
    stg_report_rows,
    stg_report_works,
)
from tantiem.marts.works import dim_work, stg_work_grade

__all__ = [
    "catalogue_work_profile",
    "dim_area",
    "dim_code_group",
    "dim_code_lists",
    "dim_country",
    "dim_distribution",
    "dim_mandate",
    "dim_process",
    "dim_production",
    "dim_rights_holder",
    "dim_rights_holder_name",
    "dim_society",
    "dim_work",
    "fact_feed_payments",
    "fact_payments",
    "fact_reservations",
    "feed_distribution",
    "feed_holder_map",
    "feed_process",
    "feed_work_map",
    "member_address",
    "member_identity",
    "member_status",
    "repeated_member_numbers",
    "stg_commission",
    "stg_completed_process",
    "stg_deduction_shares",
    "stg_member",
    "stg_report_process",
    "stg_report_rows",
    "stg_report_works",
    "stg_work_grade",
]

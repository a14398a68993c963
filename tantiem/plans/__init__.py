"""Load jobs that read the sources, then build, validate and publish warehouse tables.

Every load is idempotent: rerunning it, even after an interruption at any point, produces the same
rows. Without a ``warehouse_dir``, a load is a trial run that writes to a new scratch directory.
"""

from tantiem.plans.backfill import backfill_facts, backfill_with_restart
from tantiem.plans.catalogue import load_catalogue
from tantiem.plans.changes import export_changes
from tantiem.plans.dimensions import load_dimensions
from tantiem.plans.export import export_payment_detail
from tantiem.plans.feed import load_second_feed
from tantiem.plans.refresh import refresh_facts
from tantiem.plans.staging import load_staging
from tantiem.plans.work_versions import load_work_versions
from tantiem.plans.yearly import load_warehouse_year

__all__ = [
    "backfill_facts",
    "backfill_with_restart",
    "export_changes",
    "export_payment_detail",
    "load_catalogue",
    "load_dimensions",
    "load_second_feed",
    "load_staging",
    "load_warehouse_year",
    "load_work_versions",
    "refresh_facts",
]

"""Tests that lookups reused within a load are materialized once without changing the results."""

from tantiem import plans
from tantiem.definitions import build_sql_definition
from tantiem.plans.feed import FEED_FACT_TABLE
from tests.ledger import make_records
from tests.support import assert_same_table, run_sql


def get_write_plan(table, written_plans):
    [plan] = (
        plan for path, plan in written_plans.items() if path.startswith(table.data_root)
    )
    return plan


def test_feed_load_joins_materialized_lookups(
    spark, sources_of, warehouse, without_broadcasts, written_plans
):
    references = [("000000004", "NDREF", 1, work_key) for work_key in (7, 7, None)] + [
        (None, "NDREF", 1, 8)
    ]
    source_dir = sources_of(
        catalogue_records=[
            *make_records(
                "reference", "reference reftype refseqnbr workkey", *references
            ),
            *make_records(
                "holder_link",
                "veikey vetkey vecaen",
                (5, 1, 6),
                (5, 1, None),
                (None, 1, 6),
            ),
            *make_records("holder_name", "ipinamenbr ipbasekey ipnamekey", (6, 1, 2)),
        ],
        feed_payments=[{"workkey": 4, "ipkey": 5}, {"workkey": None, "ipkey": None}]
        * 2,
    )
    expected = run_sql(build_sql_definition("fact_feed_payments"), source_dir)
    assert_same_table(
        plans.load_second_feed(spark, source_dir, warehouse.root), expected
    )
    assert expected.num_rows == 14
    assert "Aggregate" not in get_write_plan(
        warehouse.table(FEED_FACT_TABLE), written_plans
    )

"""Register the mart tables as persistent views in the Spark catalog, for SQL-only clients."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, when

from tantiem.functions.money import total
from tantiem.operators.shape import inline_rows, project, union_by_name
from tantiem.plans.catalogue import CATALOGUE_SORT_KEYS
from tantiem.plans.dimensions import DIMENSIONS
from tantiem.plans.facts import PAYMENTS, RESERVATIONS, SETTLED_YEAR
from tantiem.plans.feed import FEED_FACT_TABLE
from tantiem.session import run_concurrently
from tantiem.storage import Warehouse

# Maps each view name to its underlying stored table.
MART_TABLES = {
    "payment_fact": PAYMENTS.table,
    "reservation_fact": RESERVATIONS.table,
    "feed_fact": FEED_FACT_TABLE,
    **{name: name for name in ("feed_distribution", "feed_process", *DIMENSIONS)},
    **{f"catalogue_{kind}": f"catalogue_{kind}" for kind in CATALOGUE_SORT_KEYS},
}

_YEARLY_FACTS = ["payment_fact", "reservation_fact"]
_AMOUNT_COLUMNS = dict(zip(MART_TABLES, (PAYMENTS.net, RESERVATIONS.net, PAYMENTS.net)))


def publish_views(spark: SparkSession, warehouse_dir: str, namespace: str) -> DataFrame:
    """Register every stored mart table as a view in a namespace, and return each view's totals.

    The views can be queried without this library or a path, and persist as long as the catalog.
    Any later load in a session using that catalog updates its table's view on completion.
    """
    if not namespace.isidentifier():
        raise ValueError(f"{namespace!r} cannot name a namespace")
    warehouse = Warehouse(spark, warehouse_dir)
    location = f"{warehouse.root}/_namespaces/{namespace}"
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {namespace} LOCATION :home", {"home": location}
    )
    steps = [
        partial(
            warehouse.table(table).name_in_catalog,
            f"{namespace}.{name}",
            [SETTLED_YEAR],
        )
        for name, table in MART_TABLES.items()
    ]
    run_concurrently(spark, steps)
    return compute_view_totals(spark, namespace)


def compute_view_totals(spark: SparkSession, namespace: str) -> DataFrame:
    """Return each view's row count, load year count and total amount, as seen by this session."""
    existing_views = {
        row.viewName for row in spark.sql(f"SHOW VIEWS IN {namespace}").collect()
    }
    view_names = [name for name in MART_TABLES if name in existing_views]
    # Add a placeholder row per view so that empty tables still appear in the result.
    schema = {
        "table_name": "string",
        "seen": "int",
        "year": "int",
        "amount": "decimal(19,4)",
    }
    dfs = [
        inline_rows(spark, [(name, None, None, None) for name in view_names], schema)
    ]
    for name in view_names:
        year_expr = "load_year" if name in _YEARLY_FACTS else "NULL"
        amount_expr = _AMOUNT_COLUMNS.get(name, "NULL")
        view_df = spark.table(f"{namespace}.{name}")
        dfs.append(
            project(
                view_df,
                table_name=repr(name),
                seen="1",
                year=year_expr,
                amount=amount_expr,
            )
        )
    name, grouped_by_view = col("table_name"), union_by_name(dfs).groupBy("table_name")
    return grouped_by_view.agg(
        count("seen").alias("row_count"),
        when(name.isin(_YEARLY_FACTS), count_distinct("year")).alias("years"),
        when(name.isin(*_AMOUNT_COLUMNS), total("amount")).alias("amount"),
    )

"""Work families: an original work and all of its direct and indirect arrangements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tantiem.functions.money import totals
from tantiem.marts.works import get_latest_works
from tantiem.operators.aggregates import row_count
from tantiem.operators.graphs import find_roots
from tantiem.operators.joins import join_skewed
from tantiem.operators.shape import project, union_by_name
from tantiem.sources import Sources
from tantiem.storage import materialize


def original_work_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each work to its root original and sum the payments for its whole family.

    A work whose parent chain runs into a cycle has ``in_loop`` set and belongs to no family.
    """
    sources = Sources(spark, source_dir)
    works = project(
        get_latest_works(sources),
        node="iceworkkey",
        parent="nullif(iceworkkeyorig, iceworkkey)",
    )
    works = materialize(works, "work-pointers")
    originals = project(
        works.filter("parent IS NULL"), node="node", root="node", depth="0"
    )
    work_roots = union_by_name(
        [originals, find_roots(works.filter("parent IS NOT NULL"))]
    )

    payments = sources.read("payments").withColumnRenamed("iceworkkey", "node")
    work_totals = payments.groupBy("node").agg(F.sum("amount").alias("paid"))
    by_root = work_roots.join(work_totals, "node", "left").groupBy("root")
    family_totals = by_root.agg(
        row_count("family_works"), *totals(family_amount="paid")
    )
    return project(
        join_skewed(work_roots, family_totals, "root", "left"),
        IceWorkKey="node",
        root_key="root",
        depth="int(depth)",
        in_loop="root IS NULL",
        family_works="family_works",
        family_amount="family_amount",
    )

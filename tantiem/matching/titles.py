"""Detect possible duplicate works registered under similar titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct

from tantiem.functions.text import normalise_text
from tantiem.operators.shape import project
from tantiem.operators.similarity import find_similar_texts
from tantiem.sources import Sources


def similar_catalogue_titles(
    spark: SparkSession, source_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Return pairs of main titles with high trigram similarity, along with their work counts.

    Full titles are compared after normalising case and whitespace. Reported similarities are
    exact, but about 1 in 400 pairs right at the threshold may be missed.
    """
    headers = Sources(spark, source_dir).read("catalogue_records", "header").dropna()
    by_title = headers.groupBy(normalise_text("label").alias("text"))
    titles = by_title.agg(count_distinct("workkey").alias("works"))
    return project(
        find_similar_texts(titles, threshold),
        title_a="a.text",
        title_b="b.text",
        similarity="similarity",
        works_a="a.works",
        works_b="b.works",
    )

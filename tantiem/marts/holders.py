"""Dimensions for rights holders and the names they are paid under."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tantiem.functions.dates import date_of_death
from tantiem.functions.text import format_full_name, label_with_key, parse_number
from tantiem.marts.members import PROFILE_COLUMNS, member_profiles
from tantiem.operators.joins import join_lookup, join_skewed
from tantiem.operators.versions import keep_latest_version
from tantiem.sources import Sources


def get_latest_holders(sources: Sources) -> DataFrame:
    """Return each holder's snapshots from its latest run, with a parsed ``member_number``."""
    snapshots = sources.read("holder_history", "holder")
    latest = keep_latest_version(snapshots, "iceipbasekey", "distributionkey")
    return latest.withColumn("member_number", parse_number("localsocietyaffnbr"))


def describe_holders(sources: Sources, members: DataFrame) -> DataFrame:
    """Build the rights holder dimension from the latest snapshots and ``stg_member`` rows."""
    full_name = format_full_name("ipbfirstname", "ipbname")
    holder_columns = {
        "IPBaseKey": col("iceipbasekey"),
        "IPBaseName": full_name,
        "IPBaseNameAndKey": label_with_key(full_name, "iceipbasekey"),
        "IPBDateOfDeath": date_of_death("dateofdeath"),
    }
    profiles = members.withColumn("member_number", col("MdlMedlemsnr"))
    holders = join_lookup(get_latest_holders(sources), profiles, "member_number")
    return holders.withColumns(holder_columns).selectExpr(
        *holder_columns, *PROFILE_COLUMNS
    )


def dim_rights_holder(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each holder's latest snapshot, including ties, joined to its member profile."""
    return describe_holders(
        Sources(spark, source_dir), member_profiles(spark, source_dir)
    )


def dim_rights_holder_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each name's latest snapshot, joined to its holder's snapshot from the same run.

    Names whose holder has no snapshot in that run are dropped.
    """
    sources = Sources(spark, source_dir)
    names = sources.read("holder_history", "name")
    holders = sources.read("holder_history", "holder").drop("load_year")
    latest_names = keep_latest_version(names, "iceipnamekey", "distributionkey")
    full_name = format_full_name("ipifirstname", "ipiname")
    holder_name = format_full_name("ipbfirstname", "ipbname")
    return join_skewed(
        latest_names, holders, ["iceipbasekey", "distributionkey"]
    ).select(
        col("iceipnamekey").alias("IPNameKey"),
        full_name.alias("IPInfoName"),
        label_with_key(full_name, "iceipnamekey").alias("IPInfoNameAndKey"),
        col("iceipbasekey").alias("IPBaseKey"),
        label_with_key(holder_name, "iceipbasekey").alias("IPBaseNameAndKey"),
    )

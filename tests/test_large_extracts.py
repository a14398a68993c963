"""Tests comparing extracts split across tasks with sequential reads of the same files."""

import random

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import isnotnull

from tantiem.session import temporary_settings
from tantiem.sources import SOURCE_TABLES
from tantiem.sources.extracts import read_extracts
from tests.support import sorted_rows

TABLE = "report_productions"
HEADER = [name for name in SOURCE_TABLES[TABLE].columns if name != "load_year"]
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 4000,
    "spark.sql.files.openCostInBytes": 0,
}
FRAGMENTS = [
    "a",
    "Ö",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\n\n",
    "\r",
    "\\",
    "#",
    '",\n"',
    ",".join(HEADER),
]


def names(count):
    rng = random.Random(5)
    random_names = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(5))) for _ in range(count)
    ]
    return [*random_names, None, "", "no quote in this line\n" * 900]


def csv_line(key, name):
    values = {"processkey": key, "productionname": name}
    return ",".join(str(values.get(column, "")) for column in HEADER)


def write(extract_dir, year, lines, ending="\n"):
    (extract_dir / f"load_year={year}").mkdir(parents=True)
    (extract_dir / f"load_year={year}/extract.csv").write_bytes(
        ending.join(lines).encode()
    )


def test_large_extract_with_mismatched_header_is_rejected(spark, tmp_path):
    write(tmp_path, 2017, [",".join(reversed(HEADER)), *[csv_line(1, "name")] * 1000])
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS), pytest.raises(
        Py4JJavaError, match="header"
    ):
        read_extracts(spark, TABLE, str(tmp_path), [2017]).collect()


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_large_extract_with_single_line_records_is_not_copied(
    spark, tmp_path, written_plans, ending
):
    lines = [",".join(HEADER), *(csv_line(key, '"a, ""b""\rc"') for key in range(1000))]
    # The last two lines are intentionally malformed.
    write(tmp_path, 2017, [*lines, "", csv_line("many", "x")], ending)

    def read_rows():
        df = read_extracts(spark, TABLE, str(tmp_path), [2017])
        return sorted_rows(
            df.withColumn("unreadable_line", isnotnull("unreadable_line"))
        )

    unsplit_rows = read_rows()
    with temporary_settings(spark, SMALL_PARTITION_SETTINGS):
        assert read_rows() == unsplit_rows and len(unsplit_rows) == 1001
    assert not written_plans

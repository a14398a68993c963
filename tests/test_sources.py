"""Test reading sources with a declared schema and ingesting text extracts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tantiem import plans
from tantiem.sources import Sources, SourceSchemaError
from tests.support import final_plan, sorted_rows, source_table

KEYS = {"processkey": 1, "reportkey": 2, "reportrowkey": 3, "workkey": 4}
HEADER = ",".join(source_table("payments", []).column_names[:-1])


def _write_extract(
    folder: Path, year: int, *lines: str, line_ending: str = "\n"
) -> str:
    (folder / f"load_year={year}").mkdir(parents=True)
    text = "".join(line + line_ending for line in lines)
    (folder / f"load_year={year}" / "payments.csv").write_bytes(text.encode())
    return str(folder)


def _csv_line(**values) -> str:
    return ",".join(str(values.get(name, "")) for name in HEADER.split(","))


def test_trims_only_trailing_spaces_from_code_columns(spark, sources_of):
    rows = [
        {"kind": "area", "aoaoid": " R\t ", "aotext": "Radio "},
        {"kind": "country"},
    ]
    assert sorted_rows(
        Sources(spark, sources_of(code_lists=rows)).code_list("area")
    ) == [(" R\t", "Radio ")]


def test_unknown_kind_raises_error(spark, empty_sources):
    with pytest.raises(ValueError, match="'areas'"):
        Sources(spark, empty_sources).code_list("areas")


def test_load_rejects_source_with_missing_column(spark, sources_of, warehouse):
    folder = sources_of()
    pq.write_table(
        source_table("payments", []).drop(["amount"]), f"{folder}/payments.parquet"
    )
    with pytest.raises(SourceSchemaError, match="payments.parquet lacks amount"):
        plans.load_warehouse_year(spark, folder, warehouse.root)
    assert warehouse.tables() == []


@pytest.mark.parametrize(
    ("table", "column", "place"),
    [
        *(("payments", "amount", file_index) for file_index in range(3)),
        ("payments", "currency", 1),
        ("report_works", "load_year", 2),
        ("reservations", "settledtimestp", 1),
        ("code_lists", "disteventorderdate", 2),
    ],
)
def test_load_rejects_source_with_column_missing_from_any_file(
    spark, sources_of, warehouse, table, column, place
):
    folder = sources_of()
    table_path = Path(folder, f"{table}.parquet")
    table_path.unlink()
    table_path.mkdir()
    for file_index in range(3):
        arrow_table = source_table(table, [{}]).drop([column] * (file_index == place))
        pq.write_table(arrow_table, table_path / f"part {file_index}.parquet")
    with pytest.raises(SourceSchemaError, match=f"lacks {column}"):
        plans.load_warehouse_year(spark, folder, warehouse.root)
    assert warehouse.tables() == []


def test_verify_accepts_value_equal_to_missing_column_sentinel(spark, tmp_path):
    arrow_table = source_table("payments", [{"shareprc": "-99999.9999"}])
    pq.write_to_dataset(
        arrow_table, tmp_path / "payments.parquet", partition_cols=["load_year"]
    )
    Sources(spark, str(tmp_path)).verify(["payments"])


def test_year_partitioned_source_uses_partition_pruning(spark, tmp_path):
    arrow_table = source_table(
        "payments", [{**KEYS, "load_year": year} for year in (2016, 2017)]
    )
    pq.write_to_dataset(
        arrow_table, tmp_path / "payments.parquet", partition_cols=["load_year"]
    )
    sources = Sources(spark, str(tmp_path))
    sources.verify(["payments"])
    year_df = sources.read("payments", years=2016)
    assert sources.load_years("payments") == [2016, 2017]
    assert sorted_rows(year_df, "load_year") == [(2016,)]
    assert "PartitionFilters: [isnotnull(load_year" in final_plan(year_df)

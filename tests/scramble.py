"""Generate random source tables from a few edge-case values to force frequent key collisions."""

from __future__ import annotations

import random
from datetime import date, datetime
from pathlib import Path

from tantiem.sources import SOURCE_TABLES, schemas
from tests.support import write_sources

_NAMES = [
    "Ek",
    " ek ",
    "EK  Al",
    "Ek Al",
    "Åsa",
    "åsa𝄞",
    "ﬁ",
    "𝄞",
    "a\tb",
    'x,"y"\n',
    "",
    " ",
]
_DURATIONS = [
    "00:03:25",
    "99:99:99",
    "",
    "3:25",
    "00:04",
    " 1: 2: 3",
    "𝄞1:00:00",
    "+1:00:00",
]
_DIGITS = ["0", "1", " 1", "01 ", "2", "3", "9", "", "+1", "X", "9" * 25]
_DATES = [
    datetime(1, 1, 1),
    datetime(1899, 12, 30, 8),
    datetime(1989, 12, 31, 23, 59),
    datetime(1990, 1, 1),
    datetime(2014, 2, 28, 12),
    datetime(2016, 1, 1),
    datetime(2016, 6, 30, 23, 59),
    datetime(2017, 4, 1),
    datetime(2017, 6, 30, 1),
    datetime(2017, 7, 1),
]

_VALUES_BY_TYPE = {
    schemas.LONG: [-1, 0, 1, 2, 3, 5],
    schemas.TEXT: _NAMES,
    schemas.CODE: ["A", "A  ", "a", " A", "Ö", ""],
    schemas.DATE: [date(2016, 3, 31), date(2017, 6, 15)],
    schemas.TIMESTAMP: _DATES,
    schemas.MONEY: ["0", "0.0001", "-5", "5", "33.3333", "-0.0050", "98765432.1234"],
    schemas.SHARE: ["0", "33.3333", "50", "99.99", "100"],
    schemas.PERCENT: ["0", "15", "33.33", "99.99", "-5", "150"],
}
_VALUES_BY_COLUMN = {
    **dict.fromkeys(
        ["mdmdst", "mdstav", "mdknkd", "mdsbyt", "mdstop", "somdst"], _DIGITS
    ),
    **dict.fromkeys(["reportkey", "reportrowkey"], [1, 2, 5]),
    **dict.fromkeys(["approvedfordistribution", "ascid", "deducttype"], range(8)),
    **dict.fromkeys(["iceipbasekey", "ipbasekey", "mdmdnr"], range(-1, 15)),
    "adadtp": ["01", "01 ", "1"],
    "anatnr": [1, 2, 100_002, -1_000_001],
    "anjbss": ["+", "+ ", "-"],
    "anjbst": ["11", "08 ", "8"],
    "caecode": ["E", "SE ", "e", "CA"],
    "deductiontypecode": ["C", "C ", "c"],
    "distributiondate": _DATES[3:],
    "distributionphase": ["D7", "D7 ", "d7"],
    "distributionstatus": ["+", "+ ", "+  ", "-"],
    "distributionymd": [0, 20160229, 20170229, 2017011, 10000101, -2017011],
    "label": [*_NAMES, "sommarnatt i skärgården", "Sommarnatt  i skärgården!"],
    "localattributetype": [1, 2, 2],
    "localattributevalue": ["b", "B", "b ", "E", "e", "ö", "Ö", "B&", ""],
    "localsocietyaffnbr": _DIGITS,
    "mdmdty": ["01", "02 ", "03", "04", "07", "05", "1"],
    "mdopnr": [
        0,
        5,
        -19800102,
        10000101,
        198001020000,
        198002300000,
        9999999999,
        10**18,
    ],
    "reference": ["000000001", "000000002 ", "000000005", "0000000-1", "3"],
    "reftype": ["NDREF", "NDREF ", "ndref"],
    "typeofright": ["PR", "PR ", "MR", "mr"],
}
_ROWS_PER_KIND = {
    "payments": 600,
    "reservations": 300,
    "report_works": 200,
    "code_lists": 8,
}


def write_random_sources(output_dir: Path, seed: int) -> str:
    """Write all source tables with random data, with about 8% nulls and 10% of rows duplicated."""
    rng = random.Random(seed)

    def generate_value(name: str, type_: str) -> object:
        if name == "load_year":
            return rng.choice([2014, 2016, 2017])
        is_duration = (name, type_) == ("workduration", schemas.TEXT)
        choices = (
            _DURATIONS
            if is_duration
            else _VALUES_BY_COLUMN.get(name) or _VALUES_BY_TYPE[type_]
        )
        return None if rng.random() < 0.08 else rng.choice(choices)

    tables = {}
    for table_name, table_spec in SOURCE_TABLES.items():
        rows = [
            {
                name: generate_value(name, type_)
                for name, type_ in table_spec.relation(kind).items()
            }
            | ({"kind": kind} if kind else {})
            for kind in table_spec.kinds or [None]
            for _ in range(_ROWS_PER_KIND.get(table_name, 40))
        ]
        tables[table_name] = rows + rng.sample(rows, len(rows) // 10)
    return write_sources(output_dir, **tables)

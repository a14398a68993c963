"""Factories for a minimal synthetic ledger, with defaults that test cases override as needed."""

from datetime import datetime

USAGE_KEYS = {"processkey": 1, "reportkey": 2, "reportrowkey": 3, "workkey": 4}


def make_records(kind, columns, *rows):
    """Build records of one kind from tuples, which may omit trailing columns."""
    return [dict(zip(columns.split(), row), kind=kind) for row in rows]


def process(**changes):
    completed_fields = {
        "distributionphase": "D7",
        "distributionstatus": "+",
        "distributionareacode": "RR",
    }
    return {"kind": "process", "processkey": 1, **completed_fields, **changes}


def commission(**changes):
    return {"kind": "commission", "processkey": 1, "commissionpercent": 20, **changes}


def deduction(deducttype, deductamount):
    fields = {
        "typeofright": "PR",
        "deducttype": deducttype,
        "deductamount": deductamount,
    }
    return {"kind": "deduction", "processkey": 1, **fields}


def analogy(selectionkey, selectedprocesskey):
    fields = {"selectionkey": selectionkey, "selectedprocesskey": selectedprocesskey}
    return {"kind": "analogy", **fields}


def report_row(**changes):
    key = {name: value for name, value in USAGE_KEYS.items() if name != "workkey"}
    return {
        **key,
        "countryofuse": "SE",
        "dateofuse": datetime(2016, 5, 4, 12),
        **changes,
    }


def report_work(**changes):
    return {**USAGE_KEYS, "duration": 180, **changes}


def payment(**changes):
    return {
        **USAGE_KEYS,
        "typeofright": "PR",
        "amount": 70,
        "deductamount": 10,
        **changes,
    }


def reservation(**changes):
    return {**USAGE_KEYS, "approvedfordistribution": 1, "reservedamount": 40, **changes}


def grade(work_key, run_key, value, **changes):
    key = {"kind": "attribute", "iceworkkey": work_key, "distributionkey": run_key}
    return {**key, "localattributetype": 2, "localattributevalue": value, **changes}


def snapshot(work_key, run_key, **changes):
    return {
        "kind": "work",
        "iceworkkey": work_key,
        "distributionkey": run_key,
        **changes,
    }


def make_source_tables(years=(2017,), **tables):
    """Build source tables with one completed process, payment and reservation per year.

    All years refer to the same usage. Keyword arguments override whole tables.
    """
    return {
        "process_records": [
            make_record(load_year=year)
            for year in years
            for make_record in (process, commission)
        ],
        "report_rows": [report_row()],
        "report_works": [report_work()],
        "payments": [payment(load_year=year) for year in years],
        "reservations": [reservation(load_year=year) for year in years],
        **tables,
    }

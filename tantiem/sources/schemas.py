"""Declared schemas of the twelve source tables.

Six tables hold several relations each, with ``kind`` as the discriminator column. Only ``kind``
and ``load_year`` are non-nullable, and no key is unique.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

INT = "int"
LONG = "bigint"
TEXT = "string"
DATE = "date"
TIMESTAMP = "timestamp_ntz"
MONEY = "decimal(19,4)"
SHARE = "decimal(9,4)"
PERCENT = "decimal(5,2)"
# String from a fixed-width field: trailing spaces are padding.
CODE = "code"


@dataclass(frozen=True)
class SourceTable:
    """Schema of a source table: the columns shared by all rows and those specific to each kind."""

    shared: Mapping[str, str]
    kinds: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def relation(self, kind: str | None = None) -> dict[str, str]:
        """Return column names and declared types for one kind, or for a table without kinds."""
        if kind not in (self.kinds or [None]):
            raise ValueError(f"kind {kind!r} is not one of {list(self.kinds)}")
        return {**self.shared, **self.kinds.get(kind, {})}

    @property
    def columns(self) -> dict[str, str]:
        """Names and Spark types of all stored columns."""
        declared_types = (
            {"kind": TEXT, **self.shared} if self.kinds else dict(self.shared)
        )
        for kind_columns in self.kinds.values():
            declared_types.update(kind_columns)
        return {
            name: TEXT if type_ == CODE else type_
            for name, type_ in declared_types.items()
        }


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format columns as a DDL string for ``DataFrameReader.schema``."""
    return ", ".join(f"{name} {type_}" for name, type_ in columns.items())


_PAYMENTS = SourceTable(
    {
        "processkey": LONG,
        "distributionkey": LONG,
        "distributioncodegroupcode": LONG,
        "distributioncode": CODE,
        "reportkey": LONG,
        "reportrowkey": LONG,
        "workkey": LONG,
        "usagekey": LONG,
        "iceworkkey": LONG,
        "iceipbasekey": LONG,
        "iceipnamekey": LONG,
        "commisiontype": LONG,
        "selectiontype": CODE,
        "localprodkey": LONG,
        "societycode": CODE,
        "usagereportsocietycode": CODE,
        "helpsocietycode": CODE,
        "caecode": CODE,
        "typeofright": CODE,
        "currency": CODE,
        "car": LONG,
        "numberofuses": LONG,
        "shareprc": SHARE,
        "amount": MONEY,
        "deductamount": MONEY,
        "load_year": INT,
    }
)

_RESERVATIONS = SourceTable(
    {
        "processkey": LONG,
        "distributionkey": LONG,
        "distributioncodegroupcode": LONG,
        "distributioncode": CODE,
        "reportkey": LONG,
        "reportrowkey": LONG,
        "workkey": LONG,
        "usagekey": LONG,
        "iceworkkey": LONG,
        "approvedfordistribution": LONG,
        "resstatus": LONG,
        "settledtimestp": TIMESTAMP,
        "reservedshare": SHARE,
        "reservedamount": MONEY,
        "load_year": INT,
    }
)

_REPORT_ROW_KEY = {"processkey": LONG, "reportkey": LONG, "reportrowkey": LONG}

_REPORT_ROWS = SourceTable(
    {
        **_REPORT_ROW_KEY,
        "countryofuse": CODE,
        "selecttype": CODE,
        "dateofuse": TIMESTAMP,
        "load_year": INT,
    }
)

_REPORT_WORKS = SourceTable(
    {**_REPORT_ROW_KEY, "workkey": LONG, "duration": LONG, "load_year": INT}
)

_REPORT_PRODUCTIONS = SourceTable(
    {
        **_REPORT_ROW_KEY,
        "localprodkey": LONG,
        "distributionkey": LONG,
        "productionname": TEXT,
        "totalmusicduration": LONG,
        "load_year": INT,
    }
)

_FEED_PROCESS = {
    "processkey": LONG,
    "distributionkey": LONG,
    "distributioncodegroupdescriptionswe": TEXT,
    "distributioncodegroupfromdate": DATE,
    "distributioncodegrouptodate": DATE,
    "distributionphase": CODE,
    "distributionstatus": CODE,
}

_PROCESS_RECORDS = SourceTable(
    {"load_year": INT},
    {
        "process": {
            **_FEED_PROCESS,
            "distributionareacode": CODE,
            "distributioncodegroup": LONG,
            "distcomment": TEXT,
        },
        "feed_process": _FEED_PROCESS,
        "commission": {
            "processkey": LONG,
            "commtype": LONG,
            "commissionpercent": PERCENT,
        },
        "deduction": {
            "processkey": LONG,
            "typeofright": CODE,
            "deducttype": LONG,
            "deductamount": MONEY,
        },
        "analogy": {"selectionkey": LONG, "selectedprocesskey": LONG},
    },
)

_WORK_HISTORY = SourceTable(
    {"load_year": INT, "iceworkkey": LONG, "distributionkey": LONG},
    {
        "work": {"worktitle": TEXT, "workduration": TEXT, "iceworkkeyorig": LONG},
        "original_title": {"worktitleoriginal": TEXT},
        "attribute": {"localattributetype": LONG, "localattributevalue": CODE},
    },
)

_HOLDER_HISTORY = SourceTable(
    {"load_year": INT, "iceipbasekey": LONG, "distributionkey": LONG},
    {
        "holder": {
            "ipbfirstname": TEXT,
            "ipbname": TEXT,
            "localsocietyaffnbr": TEXT,
            "dateofdeath": TIMESTAMP,
        },
        "name": {"iceipnamekey": LONG, "ipifirstname": TEXT, "ipiname": TEXT},
    },
)

_MEMBER_REGISTER = SourceTable(
    {"mdmdnr": LONG},
    {
        "member": {
            "mdmdty": CODE,
            "mdnamn": TEXT,
            "mdfnmn": TEXT,
            "mdopnr": LONG,
            "mdmedb": CODE,
            "mdmdst": CODE,
            "mdsokd": CODE,
            "mdstav": CODE,
            "mdknkd": CODE,
            "mdspkd": CODE,
            "mdsbyt": CODE,
            "mdstop": CODE,
            "crtdte": LONG,
            "mdafdt": LONG,
            "mdatdt": LONG,
            "mdaudt": LONG,
            "mdstdt": LONG,
            "mdsodt": LONG,
        },
        "address": {"adadnr": LONG, "adadtp": CODE},
        "domestic": {"adadnr": LONG, "asort": TEXT, "asponr": CODE},
        "foreign": {"adadnr": LONG, "auland": CODE},
    },
)

_FEED_PAYMENTS = SourceTable(
    {
        "processkey": LONG,
        "distributionkey": LONG,
        "distributionareacode": CODE,
        "distributioncode": CODE,
        "reportkey": LONG,
        "reportrowkey": LONG,
        "workkey": LONG,
        "usagekey": LONG,
        "ipkey": LONG,
        "mandateid": LONG,
        "societycode": CODE,
        "usagereportsocietycode": CODE,
        "caecode": CODE,
        "numberofuses": LONG,
        "workduration": LONG,
        "shareprc": SHARE,
        "amount": MONEY,
    }
)

_CATALOGUE_RECORDS = SourceTable(
    {},
    {
        "header": {"workkey": LONG, "label": TEXT},
        "title": {"workkey": LONG, "label": TEXT},
        "artist": {"workkey": LONG, "label": TEXT},
        "holder_name": {
            "ipnamekey": LONG,
            "ipbasekey": LONG,
            "ipinamenbr": LONG,
            "label": TEXT,
        },
        "work_share": {
            "workkey": LONG,
            "ipnamekey": LONG,
            "ipbasekey": LONG,
            "caecode": CODE,
            "shareprc": SHARE,
        },
        "reference": {
            "workkey": LONG,
            "reference": CODE,
            "reftype": CODE,
            "refseqnbr": LONG,
        },
        "holder_link": {"veikey": LONG, "vetkey": LONG, "vecaen": LONG},
    },
)

_CODE_LISTS = SourceTable(
    {},
    {
        "distribution": {
            "distributionkey": LONG,
            "description": TEXT,
            "distributiondate": TIMESTAMP,
        },
        "feed_distribution": {
            "distributionkey": LONG,
            "description": TEXT,
            "distributionymd": LONG,
        },
        "agency_distribution": {
            "anatnr": LONG,
            "anatxt": TEXT,
            "anjbss": CODE,
            "anjbst": CODE,
            "chgdte": TIMESTAMP,
        },
        "event": {
            "disteventkey": LONG,
            "disteventdesc": TEXT,
            "disteventorderdate": DATE,
        },
        "event_link": {"distributionkey": LONG, "disteventkey": LONG},
        "agency_link": {"distatnr": LONG, "disteventkey": LONG},
        "area": {"aoaoid": CODE, "aotext": TEXT},
        "area_group": {"distareacodekey": CODE, "distareagroupdesc": TEXT},
        "distribution_code": {"distributioncode": CODE, "pdcdescriptionswe": TEXT},
        "deduction_type": {
            "deductiontype": LONG,
            "deductiontypecode": CODE,
            "description": TEXT,
        },
        "approval": {"ascid": LONG, "description": TEXT},
        "reservation_status": {"resstatus": LONG, "resstatusdescriptionswe": TEXT},
        "society": {"scslsk": CODE, "scakny": TEXT, "scland": CODE},
        "country": {"lnland": CODE, "lnnamn": TEXT, "lnname": TEXT},
        "postcode": {"pnponr": CODE, "pnkomu": TEXT, "pnlan": TEXT},
        "status_reason": {"somdst": CODE, "sosokd": CODE, "sonamn": TEXT},
        "mandate": {
            "mandateid": LONG,
            "mandatename": TEXT,
            "mandaterights": TEXT,
            "typeofrule": TEXT,
            "ruleprio": LONG,
            "allwriters": TEXT,
            "inclwriter": TEXT,
        },
    },
)

SOURCE_TABLES = {
    "payments": _PAYMENTS,
    "reservations": _RESERVATIONS,
    "report_rows": _REPORT_ROWS,
    "report_works": _REPORT_WORKS,
    "report_productions": _REPORT_PRODUCTIONS,
    "process_records": _PROCESS_RECORDS,
    "work_history": _WORK_HISTORY,
    "holder_history": _HOLDER_HISTORY,
    "member_register": _MEMBER_REGISTER,
    "feed_payments": _FEED_PAYMENTS,
    "catalogue_records": _CATALOGUE_RECORDS,
    "code_lists": _CODE_LISTS,
}

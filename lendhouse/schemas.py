"""Declared schemas, keys and vocabularies of the lending feeds."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import types as T

# End of an open type 2 version: valid_to_dttm of every current row.
OPEN_END = dt.datetime(9999, 12, 31, 23, 59, 59)

# Application status literals, as the source system writes them.
APPROVED = "Одобрена"
REJECTED = "Отклонена"
CANCELED = "Аннулирована"
ANALYSIS = "Анализ"

# Loan status literals, as the source system writes them.
LOAN_ACTIVE = "Активен"
LOAN_OVERDUE = "Просрочен"
LOAN_CLOSED = "Закрыт"

# Source load-status literal meaning that a table was fully delivered.
LOAD_DONE = "DONE"


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG, INT, STR = T.LongType(), T.IntegerType(), T.StringType()
NTZ, DATE = T.TimestampNTZType(), T.DateType()
MONEY, RATE = T.DecimalType(15, 2), T.DecimalType(5, 2)


@dataclass(frozen=True)
class FeedSpec:
    """A source feed: its name, key, payload columns and declared types."""

    name: str
    key: str
    schema: T.StructType
    # Attributes a type 2 history tracks (empty for insert-only tables).
    history_attrs: tuple[str, ...] = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def payload(self) -> list[str]:
        """All feed columns except the batch stamp."""
        return [c for c in self.columns if c != "load_dttm"]


FEEDS: dict[str, FeedSpec] = {
    s.name: s
    for s in [
        FeedSpec("loan_types", "loantypeid",
                 _schema(("loantypeid", LONG), ("typename", STR), ("load_dttm", NTZ))),
        FeedSpec("credit_scores", "creditscoreid",
                 _schema(("creditscoreid", LONG), ("score", INT), ("load_dttm", NTZ))),
        FeedSpec("job_categories", "jobcategoryid",
                 _schema(("jobcategoryid", LONG), ("categoryname", STR), ("load_dttm", NTZ)),
                 history_attrs=("categoryname",)),
        FeedSpec("borrowers", "clientid",
                 _schema(("clientid", LONG), ("fullname", STR), ("dateofbirth", DATE),
                         ("email", STR), ("phone", STR), ("registrationdate", NTZ),
                         ("jobcategoryid", LONG), ("creditscoreid", LONG), ("load_dttm", NTZ)),
                 history_attrs=("fullname", "dateofbirth", "email", "phone",
                                "registrationdate", "jobcategoryid", "creditscoreid")),
        FeedSpec("loan_products", "loanproductid",
                 _schema(("loanproductid", LONG), ("productname", STR), ("loantypeid", LONG),
                         ("interestrate", RATE), ("load_dttm", NTZ))),
        FeedSpec("applications", "applicationid",
                 _schema(("applicationid", LONG), ("clientid", LONG), ("applicationdate", NTZ),
                         ("requestedamount", MONEY), ("status", STR), ("processingtime", INT),
                         ("loanproductid", LONG), ("paymentratio", RATE), ("load_dttm", NTZ))),
        FeedSpec("loans", "loanid",
                 _schema(("loanid", LONG), ("applicationid", LONG), ("amount", MONEY),
                         ("startdate", NTZ), ("enddate", NTZ), ("status", STR),
                         ("load_dttm", NTZ))),
    ]
}

# Parents before children: the order in which feeds are validated and loaded.
FEED_ORDER: tuple[str, ...] = tuple(FEEDS)

LOAD_STATUS_SCHEMA = _schema(("tablename", STR), ("loaddate", NTZ), ("status", STR),
                             ("recordcount", LONG))

HISTORY_TABLES = ("job_categories", "borrowers")
INSERT_ONLY_TABLES = tuple(n for n in FEED_ORDER if n not in HISTORY_TABLES)

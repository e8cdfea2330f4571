"""The lending configuration of the generic operators.

:class:`Lending` derives every warehouse table from the feeds as a lazy
DataFrame: validated feeds, the insert-only detail store, the type 2
histories, upserted latest states and the quarantine. Each derived table is
built once per object, so queries that use it twice share one plan node and
Spark can reuse its shuffles.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendhouse.operators import history, quality
from lendhouse.operators.quality import ParentRule, Rule, non_empty
from lendhouse.schemas import FEED_ORDER, FEEDS, HISTORY_TABLES
from lendhouse.sources.feeds import Feeds
from lendhouse.sources.store import WarehouseStore

# Parent checks of each feed: reason code, foreign key column, parent feed.
PARENT_LINKS: dict[str, list[tuple[str, str, str]]] = {
    "borrowers": [("unknown_job_category", "jobcategoryid", "job_categories"),
                  ("unknown_credit_score", "creditscoreid", "credit_scores")],
    "loan_products": [("unknown_loan_type", "loantypeid", "loan_types")],
    "applications": [("unknown_client", "clientid", "borrowers"),
                     ("unknown_product", "loanproductid", "loan_products")],
    "loans": [("unknown_application", "applicationid", "applications")],
}

# Foreign keys whose parent ids can be very hot in the child (one client may
# hold a large share of all applications); they join through (fk, batch) pairs.
SPREAD_LINKS = {("applications", "clientid")}

DEFAULT_AS_OF = dt.datetime(2025, 1, 1)


class Lending:
    """Warehouse tables derived from one set of feeds."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds
        self._validated: dict[str, DataFrame] = {}
        self._dds: dict[str, DataFrame] = {}

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Lending":
        return cls(Feeds.read(spark, root))

    # ------------------------------------------------------------------ rules
    def rules(self, name: str) -> list[Rule | ParentRule]:
        """The ordered quality rules of a feed."""
        parent = {code: ParentRule(code, fk, self.first_valid(p), FEEDS[p].key,
                                   spread=(name, fk) in SPREAD_LINKS)
                  for code, fk, p in PARENT_LINKS.get(name, [])}
        c = F.col
        return {
            "loan_types": lambda: [Rule("empty_payload", non_empty("typename"))],
            "job_categories": lambda: [Rule("empty_payload", non_empty("categoryname"))],
            "credit_scores": lambda: [Rule("score_out_of_range", c("score").between(300, 850))],
            "borrowers": lambda: [
                Rule("empty_name_or_email", non_empty("fullname") & non_empty("email")),
                Rule("email_without_at", c("email").contains("@")),
                parent["unknown_job_category"], parent["unknown_credit_score"]],
            "loan_products": lambda: [
                Rule("empty_name", non_empty("productname")), parent["unknown_loan_type"],
                Rule("rate_out_of_range", c("interestrate").between(0, 100))],
            "applications": lambda: [
                parent["unknown_client"], parent["unknown_product"],
                Rule("amount_not_positive", c("requestedamount") > 0),
                Rule("ratio_out_of_range", c("paymentratio").between(0, 1))],
            "loans": lambda: [
                parent["unknown_application"],
                Rule("amount_not_positive", c("amount") > 0),
                Rule("start_not_before_end", c("startdate") < c("enddate"))],
        }[name]()

    # ------------------------------------------------------------- validation
    def validated(self, name: str) -> DataFrame:
        """Every delivered row (copies included) with ``passed`` and ``reason``."""
        if name not in self._validated:
            self._validated[name] = quality.apply_rules(self.feeds[name], self.rules(name))
        return self._validated[name]

    def first_valid(self, name: str) -> DataFrame:
        return quality.first_valid(self.validated(name), FEEDS[name].key)

    def report(self, name: str) -> DataFrame:
        """One row per distinct delivered row: key, batch, passed, reason."""
        return quality.validation_report(self.validated(name), FEEDS[name].key)

    def passing(self, name: str) -> DataFrame:
        """Valid deliveries with the feed's own columns (copies not removed)."""
        return self.validated(name).where("passed").select(*FEEDS[name].columns)

    def quarantine(self) -> DataFrame:
        """Every rejected distinct row of every feed with its first failing rule."""
        parts = [quality.rejects(self.validated(n), n, FEEDS[n].key) for n in FEED_ORDER]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # ----------------------------------------------------------------- stores
    def dds(self, name: str) -> DataFrame:
        """Insert-only detail table: each key with its first valid delivery."""
        if name not in self._dds:
            spec = FEEDS[name]
            self._dds[name] = history.first_delivery(self.passing(name), spec.key, spec.payload)
        return self._dds[name]

    def latest(self, name: str) -> DataFrame:
        """Upserted state: each key with its latest valid delivery."""
        spec = FEEDS[name]
        return history.latest_delivery(self.passing(name), spec.key, spec.payload)

    def scd2(self, name: str, mode: str = "changed_only") -> DataFrame:
        """Type 2 history of a history feed."""
        spec = FEEDS[name]
        if name not in HISTORY_TABLES:
            raise ValueError(f"{name} keeps no type 2 history")
        return history.scd2_versions(self.passing(name), spec.key, list(spec.history_attrs), mode)

    @cached_property
    def scd2_borrowers(self) -> DataFrame:
        return self.scd2("borrowers")

    @cached_property
    def scd2_job_categories(self) -> DataFrame:
        return self.scd2("job_categories")

    def borrowers_as_of(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        return history.versions_as_of(self.scd2_borrowers, as_of)

    def jobs_as_of(self, as_of=DEFAULT_AS_OF) -> DataFrame:
        return history.versions_as_of(self.scd2_job_categories, as_of)


class KeptLending(Lending):
    """Writes what many results start from to ``store`` once, instead of working it out for each of them.

    That is the judged rows of the tables in ``judged`` and every insert-only detail table asked for.
    """

    def __init__(self, feeds: Feeds, store: WarehouseStore, judged: tuple[str, ...] = ()):
        super().__init__(feeds)
        self.store, self.judged = store, judged

    def kept(self, df: DataFrame, kind: str, name: str) -> DataFrame:
        return self.store.read(self.store.write(df, kind, name, 0))

    def validated(self, name: str) -> DataFrame:
        if name not in self._validated:
            rows = super().validated(name)
            self._validated[name] = self.kept(rows, "judged", name) if name in self.judged else rows
        return self._validated[name]

    def stamped(self, name: str) -> DataFrame:
        """An insert-only detail table with the batch that brought each key."""
        if name not in self._dds:
            spec = FEEDS[name]
            self._dds[name] = self.kept(history.first_delivery(self.passing(name), spec.key, spec.columns), "detail", name)
        return self._dds[name]

    def dds(self, name: str) -> DataFrame:
        return self.stamped(name).drop(quality.BATCH)

    def first_valid(self, name: str) -> DataFrame:
        if name not in self._dds:
            return super().first_valid(name)
        return self._dds[name].select(FEEDS[name].key, F.col(quality.BATCH).alias("first_valid_dttm"))

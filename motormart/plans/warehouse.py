"""A build of the lake over one set of landed tables.

``Warehouse`` writes each Silver, history, dimension and fact table once, the
first time it is needed, under a fresh folder in the session's shared
checkpoint location, and serves every later use from the written Parquet. So
the store and customer facts read the stored order fact, measures read stored
facts, and no query recomputes the cleaning of the raw files. Writing also cuts
lineage: a lost executor costs at most a re-read of a written table.

Staging models stay lazy; Catalyst inlines them into the tables that use them.

A build can start from an earlier one. Its Silver tables then take in only what has
landed since, and a table is copied if nothing has landed in the sources behind it.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motormart.functions.columns import ts_literal
from motormart.operators.dealing import deal_out
from motormart.plans import dimensions as D
from motormart.plans import facts as FX
from motormart.plans import silver as S
from motormart.plans import staging as STG
from motormart.plans.kept_histories import REPLAYS, KeptHistory
from motormart.sources.schemas import SILVER_KEYS
from motormart.sources.sinks import read_table, sink_table
from motormart.sources.tables import read_raw, read_typed
from motormart.sources.workspace import new_folder, use_utc

# Audit stamp of the scheduled build.
RUN_TS = "2026-02-01 00:00:00"

# Tables written partitioned, with their partition columns.
PARTITIONED = {"product_sales_fact": ("date_id",)}

# Sources behind each table that stays the same, but for its load stamp, while nothing lands in them.
BEHIND: dict[str, tuple[str, ...]] = {
    **{f"silver_{source}": (source,) for source in SILVER_KEYS},
    "customers_snapshot": ("customers",),
    "products_snapshot": ("products",),
    "stores_snapshot": ("stores",),
    "dim_customers": ("customers",),
    "dim_products": ("products",),
    "dim_store": ("stores",),
    "orders_fact": ("orders", "order_items"),
    "store_sales_fact": ("orders", "order_items"),
    "customer_revenue_fact": ("orders", "order_items"),
    "product_sales_fact": ("orders", "order_items"),
}


class Warehouse:
    """Lazily built Silver and Gold tables over the raw tables in ``root``.

    ``landed_before`` rebuilds the lake as it stood before that instant, from
    only the files landed by then. With ``histories``, a folder that outlives the
    build, the Type 2 histories are kept there and take in only newly landed files.
    ``earlier`` is a build of the same tables as they stood at an earlier instant; what
    it has written by then is not worked out again.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        run_ts: str = RUN_TS,
        landed_before: str | None = None,
        folder: str | None = None,
        histories: str | None = None,
        earlier: Warehouse | None = None,
    ) -> None:
        use_utc(spark)
        self.spark = spark
        self.root = root
        self.run_ts = run_ts
        self.landed_before = landed_before
        self.folder = folder or new_folder(spark, "build")
        self.histories = histories
        self.earlier = earlier
        self._landed: dict[tuple[str, str], bool] = {}
        self._built: dict[str, DataFrame] = {}
        self._lock = threading.RLock()
        self._builders: dict[str, Callable[[], DataFrame]] = {
            "silver_orders": lambda: self.silver("orders"),
            "silver_order_items": lambda: self.silver("order_items"),
            "silver_customers": lambda: self.silver("customers"),
            "silver_products": lambda: self.silver("products"),
            "silver_stores": lambda: self.silver("stores"),
            "silver_employees": lambda: self.silver("employees"),
            "customers_snapshot": lambda: self.history("customers"),
            "products_snapshot": lambda: self.history("products"),
            "stores_snapshot": lambda: self.history("stores"),
            "dim_customers": lambda: D.dim_customers(self.table("customers_snapshot")),
            "dim_products": lambda: D.dim_products(self.table("products_snapshot")),
            "dim_store": lambda: D.dim_store(self.table("stores_snapshot")),
            "dim_dates": lambda: D.dim_dates(self.dates_stg(), self.run_ts),
            "dim_employees": lambda: D.dim_employees(self.employees_stg()),
            "orders_fact": lambda: FX.orders_fact(
                self.orders_stg(), self.lines_by_order(), self.dates_stg(), self.run_ts
            ),
            "store_sales_fact": lambda: FX.store_sales_fact(self.table("orders_fact"), self.run_ts),
            "customer_revenue_fact": lambda: FX.customer_revenue_fact(
                self.table("orders_fact"), self.run_ts
            ),
            "product_sales_fact": lambda: FX.product_sales_fact(
                self.lines_by_order(), self.orders_stg(), self.run_ts
            ),
        }

    # Inputs -----------------------------------------------------------------

    def raw(self, source: str) -> DataFrame:
        return read_raw(self.spark, self.root, source, self.landed_before)

    def typed(self, name: str) -> DataFrame:
        return read_typed(self.spark, self.root, name)

    def cleaned(self, source: str) -> DataFrame:
        """Every landed row of a source with Silver cleaning applied, not deduplicated."""
        return S.clean(self.raw(source), source)

    def written_before(self, name: str) -> Warehouse | None:
        """The latest earlier build that has written table ``name``."""
        lake = self.earlier
        while lake is not None and name not in lake._built:
            lake = lake.earlier
        return lake

    def landed_since(self, source: str, instant: str) -> DataFrame:
        """Landed rows of a source that a build as of ``instant`` doesn't have."""
        return self.raw(source).where((F.col("landed_at") >= ts_literal(instant)) | F.col("landed_at").isNull())

    def has_landed(self, source: str, instant: str) -> bool:
        if (source, instant) not in self._landed:
            self._landed[source, instant] = not self.landed_since(source, instant).isEmpty()
        return self._landed[source, instant]

    def silver(self, source: str) -> DataFrame:
        """Silver table of a source, from an earlier build's where there is one."""
        lake = self.written_before(f"silver_{source}")
        if lake is None:
            return S.silver(self.raw(source), source)
        instant = lake.landed_before
        return S.silver_since(lake.table(f"silver_{source}"), self.landed_since(source, instant), source, instant)

    def rows_of(self, name: str) -> DataFrame:
        """Rows of table ``name``: an earlier build's with this build's stamp if they can't have changed."""
        lake = self.written_before(name)
        if lake is None or name not in BEHIND or any(self.has_landed(s, lake.landed_before) for s in BEHIND[name]):
            return self._builders[name]()
        rows = lake.table(name)
        return rows.withColumn("loaded_at", ts_literal(self.run_ts)) if "loaded_at" in rows.columns else rows

    def history(self, source: str) -> DataFrame:
        """Type 2 history of customers, products or stores."""
        if self.histories is None:
            return REPLAYS[source](self.cleaned(source))
        kept = KeptHistory(self.spark, f"{self.histories}/{source}", source)
        kept.update(self.cleaned(source))
        return kept.read()

    # Staging views ----------------------------------------------------------

    def orders_stg(self) -> DataFrame:
        return STG.orders_stg(self.table("silver_orders"))

    def order_items_stg(self) -> DataFrame:
        return STG.order_items_stg(self.table("silver_order_items"))

    def lines_by_order(self) -> DataFrame:
        """Order lines that name an order, dealt out by it for the facts that group and join them so."""
        lines = self.order_items_stg().where(F.col("order_id").isNotNull())
        return deal_out(lines, ["order_id"], self.table("silver_order_items").count())

    def customers_stg(self) -> DataFrame:
        return STG.customers_stg(self.table("silver_customers"))

    def products_stg(self) -> DataFrame:
        return STG.products_stg(self.table("silver_products"))

    def stores_stg(self) -> DataFrame:
        return STG.stores_stg(self.table("silver_stores"), self.run_ts)

    def employees_stg(self) -> DataFrame:
        return STG.employees_stg(self.typed("employees"))

    def dates_stg(self) -> DataFrame:
        return STG.dates_stg(self.typed("calendar_dates"))

    # Written tables ---------------------------------------------------------

    STAGING = (
        "orders_stg", "order_items_stg", "customers_stg", "products_stg",
        "stores_stg", "employees_stg", "dates_stg",
    )

    def model(self, name: str) -> DataFrame:
        """Any model by name: a lazy staging view or a written table."""
        if name in self.STAGING:
            return getattr(self, name)()
        return self.table(name)

    @property
    def names(self) -> tuple[str, ...]:
        return tuple(self._builders)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table(self, name: str) -> DataFrame:
        """The written table ``name``, building it (and what it reads) on first use."""
        with self._lock:
            if name not in self._built:
                df = self.rows_of(name)
                sink_table(df, self.path(name), PARTITIONED.get(name, ()))
                self._built[name] = read_table(self.spark, self.path(name), df.schema)
            return self._built[name]


_BUILDS: dict[tuple, Warehouse] = {}
_BUILDS_LOCK = threading.Lock()


def warehouse(
    spark: SparkSession,
    root: str,
    run_ts: str = RUN_TS,
    landed_before: str | None = None,
    earlier: Warehouse | None = None,
) -> Warehouse:
    """The session's build over ``root``; tables built once are shared by every query.

    Raw tables are treated as immutable for the life of the Spark application;
    construct a new ``Warehouse`` to rebuild after new files land. A build that is new to
    the session starts from ``earlier``.
    """
    key = (spark.sparkContext.applicationId, root.rstrip("/"), run_ts, landed_before)
    with _BUILDS_LOCK:
        if key not in _BUILDS:
            _BUILDS[key] = Warehouse(spark, root, run_ts, landed_before, earlier=earlier)
        return _BUILDS[key]

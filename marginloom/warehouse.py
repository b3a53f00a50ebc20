"""A folder of raw tables, and the views that are derived from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from marginloom.concurrency import run_concurrently
from marginloom.operators import (
    acquisition,
    advertising,
    cohorts,
    customers,
    lines,
    profit,
    subscriptions,
)
from marginloom.operators.relational import prefilter_by_keys
from marginloom.sources.parquet import read_table, write_table
from marginloom.sources.scratch import scratch_folder

SEMANTIC_VIEWS = (
    "order_item_economics",
    "daily_business_metrics",
    "product_daily_metrics",
    "customer_value",
    "acquisition_channel_metrics",
    "acquisition_campaign_metrics",
    "cohort_monthly_retention",
    "campaign_weekly_metrics",
    "subscription_summary",
)


def _raw_table_property(table: str) -> property:
    return property(lambda self: self.table(table), doc=f"The raw table `{table}`.")


def _view(build: Callable[[Warehouse], DataFrame]) -> property:
    """A derived frame whose plan is built on first use."""

    def get(self: Warehouse) -> DataFrame:
        return self._once(build.__name__, lambda: build(self))

    return property(get, doc=build.__doc__)


def _shared_view(build: Callable[[Warehouse], DataFrame]) -> property:
    """A `_view` that feeds several others, so that a staged warehouse stores it on first use."""

    def get(self: Warehouse) -> DataFrame:
        return self._once(
            build.__name__, lambda: self._stage(build.__name__, build(self))
        )

    return property(get, doc=build.__doc__)


class Warehouse:
    """The raw tables of a folder and the views over them, as DataFrames.

    Nothing is opened until it is asked for, so a folder needs only the tables that a report reads.
    Views are lazy plans, which lets Spark prune them to the columns and rows in use. A job that
    runs many reports should use `Warehouse.staged` instead.

    A frame in `given` stands in for the table or view of its name: a table from a catalog, say,
    or a view that `publish_views` has stored.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        given: Mapping[str, DataFrame] | None = None,
        staging: str | None = None,
    ) -> None:
        self.spark = spark
        self.folder = folder
        self._staging = staging
        self._given = dict(given or {})
        self._frames = dict(self._given)
        self._locks: dict[str, Lock] = {}

    @classmethod
    @contextmanager
    def staged(cls, spark: SparkSession, folder: str) -> Iterator[Warehouse]:
        """A warehouse that computes each shared view once, for any number of reports and threads.

        The views are kept in the shared folder until the block ends, so results must be written
        or checkpointed inside it.
        """
        with scratch_folder(spark, "views") as staging:
            yield cls(spark, folder, staging=staging)

    def table(self, name: str) -> DataFrame:
        """A table of the folder, by its file name."""
        return self._once(name, lambda: read_table(self.spark, self.folder, name))

    def replacing(self, tables: Mapping[str, DataFrame]) -> Warehouse:
        """An unstaged warehouse in which these frames stand in for the tables of their names."""
        return Warehouse(self.spark, self.folder, {**self._given, **tables})

    def for_orders(self, orders: DataFrame) -> Warehouse:
        """A warehouse of some orders, in which other orders' items and charges are shed before any shuffle.

        Charges are chosen by their item and never by their own date, since they may be booked much later.
        """
        items = prefilter_by_keys(self.items, orders, ["order_id"])
        count = items.count()
        charges = {
            table: prefilter_by_keys(self.table(table), items, ["order_item_id"], count)
            for table in ("fact_refunds", "fact_amazon_fees", "fact_cogs")
        }
        return self.replacing(
            {"fact_orders": orders, "fact_order_items": items, **charges}
        )

    def prepare(self, *views: str) -> None:
        """Stage the named views side by side, instead of one after the other as they come into use."""
        run_concurrently(self.spark, lambda view: getattr(self, view), views)

    def share_charged_items(self) -> None:
        """Join items to charges only once, for a job that needs the order lines and the reports as well."""
        charged = self._stage(
            "charged_items", lines.charged_items(self.items, self.item_charges)
        )
        self._once("item_economics", lambda: lines.to_item_economics(charged))
        self._once(
            "order_item_economics",
            lambda: lines.to_order_item_economics(charged, self.orders),
        )

    products = _raw_table_property("dim_products")
    events = _raw_table_property("dim_events")
    campaigns = _raw_table_property("dim_campaigns")
    customers = _raw_table_property("dim_customers")
    ads = _raw_table_property("fact_ad_performance")
    ad_report_lines = _raw_table_property("ad_report_lines")
    subscriptions = _raw_table_property("fact_subscriptions")
    orders = _raw_table_property("fact_orders")
    items = _raw_table_property("fact_order_items")
    refunds = _raw_table_property("fact_refunds")
    fees = _raw_table_property("fact_amazon_fees")
    cogs = _raw_table_property("fact_cogs")

    @_view
    def item_charges(self) -> DataFrame:
        """Refunds, fees and costs per item, in cents."""
        return lines.item_charges(self.refunds, self.fees, self.cogs)

    @_shared_view
    def item_economics(self) -> DataFrame:
        """Revenue, costs and profit per item, in cents."""
        return lines.item_economics(self.items, self.item_charges)

    @_view
    def item_revenue(self) -> DataFrame:
        """`item_economics` down to net revenue, which spares reading the two largest tables."""
        return lines.item_economics(self.items, lines.item_charges(self.refunds))

    @_shared_view
    def order_economics(self) -> DataFrame:
        """Revenue, costs and profit per order, in cents."""
        return lines.order_economics(self.item_economics, self.orders)

    @_view
    def costed_customers(self) -> DataFrame:
        """All customers on record, with their acquisition cost."""
        return acquisition.with_acquisition_cost(self.customers, self.ads)

    @_view
    def customer_lifetimes(self) -> DataFrame:
        """`customer_value` without acquisition cost, which spares reading the ads."""
        return customers.customer_lifetimes(self.order_economics, self.customers)

    @_shared_view
    def product_days(self) -> DataFrame:
        """`product_daily_metrics` without the order count, which costs a shuffle of its own."""
        return self.product_daily_metrics.drop("orders")

    @_view
    def order_item_economics(self) -> DataFrame:
        """Net revenue and profit before ads of every order line."""
        return lines.order_item_economics(self.items, self.orders, self.item_charges)

    @_shared_view
    def daily_business_metrics(self) -> DataFrame:
        """Daily profit and loss of the whole business."""
        return profit.daily_business_metrics(self.order_economics, self.ads)

    @_view
    def product_daily_metrics(self) -> DataFrame:
        """Daily profit and loss per product."""
        sold = lines.line_economics(self.item_economics, self.orders)
        return profit.product_daily_metrics(sold, self.ads)

    @_shared_view
    def customer_value(self) -> DataFrame:
        """Each buyer's early and lifetime value, profit and return on acquisition cost."""
        return customers.customer_value(self.order_economics, self.costed_customers)

    @_view
    def acquisition_channel_metrics(self) -> DataFrame:
        """Acquisition cost against customer value, per paid channel."""
        return acquisition.acquisition_channel_metrics(self.customer_value)

    @_view
    def acquisition_campaign_metrics(self) -> DataFrame:
        """Acquisition cost against customer value, per campaign."""
        return acquisition.acquisition_campaign_metrics(self.customer_value)

    @_view
    def cohort_monthly_retention(self) -> DataFrame:
        """The share of each monthly cohort that orders in each later month."""
        return cohorts.cohort_monthly_retention(self.customers, self.orders)

    @_shared_view
    def campaign_weekly_metrics(self) -> DataFrame:
        """Weekly spend and efficiency of each campaign."""
        return advertising.campaign_weekly_metrics(self.ads, self.campaigns)

    @_view
    def subscription_summary(self) -> DataFrame:
        """Subscription uptake and economics by customer type and campaign."""
        return subscriptions.subscription_summary(
            self.order_economics, self.customers, self.subscriptions
        )

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks.setdefault(name, Lock()):
            if name not in self._frames:
                self._frames[name] = build()
            return self._frames[name]

    def _stage(self, name: str, view: DataFrame) -> DataFrame:
        return write_table(view, self._staging, name) if self._staging else view

"""Live tables built from the daily ad performance stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_add, when, zeroifnull

from marginloom.functions import measures
from marginloom.functions.dates import week_start
from marginloom.functions.money import sum_money, sum_money_columns
from marginloom.settings import WEEKLY_SPEND_CAP
from marginloom.streaming.live_table import LiveTable


class SpendGuardrail(LiveTable):
    """Campaign weeks whose cumulative spend has reached `cap`, with the date it first did.

    Each week's state holds the cumulative spend for all seven days, so a late-arriving row or a
    credit corrects `crossed_on` or removes the week from the table.
    """

    keys = ("campaign_id", "week_start")
    cap = WEEKLY_SPEND_CAP

    def updates(self) -> DataFrame:
        def date_if_cap_reached(weekday: int) -> Column:
            cumulative_spend = sum_money(
                when(F.weekday("date_day") <= weekday, col("ad_spend"))
            )
            return when(cumulative_spend >= self.cap, date_add("week_start", weekday))

        return (
            self.stream("fact_ad_performance")
            .withColumn("week_start", week_start("date_day"))
            .groupBy(*self.keys)
            .agg(
                coalesce(*[date_if_cap_reached(weekday) for weekday in range(7)]).alias(
                    "crossed_on"
                ),
                *sum_money_columns("ad_spend"),
                zeroifnull(F.sum("new_customers")).alias("new_customers"),
            )
            .withColumn("new_customer_cac", measures.new_customer_cac())
        )

    def is_obsolete(self) -> Column:
        return col("crossed_on").isNull()

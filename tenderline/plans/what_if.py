"""Compare the timelines produced by two versions of the inputs, without modifying the history."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import named
from tenderline.plans.timeline import index_by_card, case_files, entries
from tenderline.settings import Settings
from tenderline.sources.tables import Tables


def compute_days_off_impact(
    tables: Tables, settings: Settings, days_off: Iterable[date]
) -> DataFrame:
    """Return the milestones whose date is changed, added or removed if `days_off` become non-working days.

    The evidence does not depend on the calendar, so both scenarios are evaluated and compared in the same row.
    """
    purchases = case_files(tables, settings)
    working_date = F.when(
        ~F.col("calendar_date").isin(list(days_off)), F.col("working_date")
    )
    scenario = tables.replace(
        work_calendar=tables.work_calendar.withColumn("working_date", working_date)
    )

    def pair_dates(card_id: Column, old: Column, new: Column) -> Column:
        return F.struct(named(old_date=old.estimated_date, new_date=new.estimated_date))

    date_pairs = F.map_zip_with(
        index_by_card(entries(tables, settings)),
        index_by_card(entries(scenario, settings)),
        pair_dates,
    )
    return (
        purchases.select("purchase_id", F.explode(date_pairs).alias("card_id", "dates"))
        .select("purchase_id", "card_id", "dates.*")
        .where(~F.equal_null("old_date", "new_date"))
        .withColumn("shift_days", F.datediff("new_date", "old_date"))
    )

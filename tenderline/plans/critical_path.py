"""Critical path analysis: find the forecasts that determine each purchase's end date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.plans.progress import count_cards_passed, is_on_main_path
from tenderline.plans.timeline import case_files, entries, add_outcomes
from tenderline.settings import Settings
from tenderline.sources.tables import Tables
from tenderline.vocabulary import FACT, FORECAST, Status


def build_critical_paths(tables: Tables, settings: Settings) -> DataFrame:
    """Return the dependency chain leading to each purchase's final forecast, one row per step.

    Only speeding up a card on this chain makes `final_date` earlier. Step 1 is the actionable step, and
    its `cause` identifies the constraint: 'overdue', 'work_in_progress', a 'fact', 'stored_fact' or
    'stored_forecast' of `after_card_id`, or other evidence such as a 'review_deadline'. Every later
    step has the cause 'forecast' and falls `workdays_added` workdays after the previous step.

    The final forecast is the last one on the main path. A purchase with a fact on a later card has
    bypassed that forecast's card and has no critical path.
    """

    def prepend_if_critical(chain: Column, entry: Column) -> Column:
        basis = F.get(chain, 0).basis
        is_predecessor = (basis.source == "forecast") & (basis.card_id == entry.card_id)
        is_final = (F.size(chain) == 0) & is_on_main_path(entry)
        return F.when(
            is_final | is_predecessor, F.array_prepend(chain, entry)
        ).otherwise(chain)

    def get_progress(date_type: int) -> Column:
        return count_cards_passed(
            "timeline", lambda entry: entry.date_type == date_type
        )

    # A card depends only on earlier cards, so a single reverse pass finds the whole chain.
    forecasts = F.reverse(
        F.filter("timeline", lambda entry: entry.date_type == FORECAST)
    )
    empty_chain = F.array_repeat(F.get("timeline", 0), 0)

    position = F.col("position")
    step_date = F.col("step.estimated_date")
    final_step = F.element_at("chain", -1)
    return (
        add_outcomes(
            case_files(tables, settings), entries(tables, settings, traced=True)
        )
        .where(get_progress(FORECAST) > get_progress(FACT))
        .select(
            "purchase_id",
            "status",
            F.aggregate(forecasts, empty_chain, prepend_if_critical).alias("chain"),
        )
        .select("*", F.posexplode_outer("chain").alias("position", "step"))
        .where(position.isNotNull())
        .select(
            "purchase_id",
            (position + 1).alias("step_no"),
            "step.card_id",
            step_date,
            F.col("step.basis.source").alias("cause"),
            F.col("step.basis.card_id").alias("after_card_id"),
            tables.calendar.between(
                F.get("chain", position - 1).estimated_date, step_date
            ).alias("workdays_added"),
            final_step.card_id.alias("final_card_id"),
            final_step.estimated_date.alias("final_date"),
            (F.col("status") == Status.OK).alias("is_whole_timeline"),
        )
    )

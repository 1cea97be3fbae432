"""On the messy dataset, every reported stale date is unsupported, and shifting it changes its dependent card's date."""

from tenderline.queries.forecast import stale_milestones
from tenderline.queries.plain_sql import render_plain_sql
from tests.support import load_duckdb


def test_stale_dates_are_unsupported_and_affect_dependent_cards(spark, messy_dir):
    connection = load_duckdb(messy_dir)
    connection.from_arrow(stale_milestones(spark, messy_dir).toArrow()).create("listed")

    def count_rows(query: str) -> int:
        return len(connection.sql(query).fetchall())

    unsupported_sql = render_plain_sql("unsupported_dates")
    status_sql = render_plain_sql("forecast_status")
    assert not count_rows(
        f"SELECT * EXCLUDE (steered_card_id, steered_date) FROM listed EXCEPT ({unsupported_sql})"
    )
    assert count_rows(
        f"FROM listed JOIN ({status_sql}) USING (purchase_id) WHERE status = 'failed'"
    )

    connection.sql(
        "UPDATE forecast_history h SET estimated_date = steered_date + 40 FROM listed l "
        "WHERE (h.purchase_id, h.card_id, h.estimated_date) = (l.purchase_id, l.card_id, stored_date)"
    )
    updated_dates_sql = f"SELECT purchase_id, card_id, estimated_date FROM ({render_plain_sql('forecast_timeline')})"
    original_dates_sql = "SELECT purchase_id, steered_card_id, steered_date FROM listed"
    assert not count_rows(
        f"{original_dates_sql} INTERSECT {updated_dates_sql} WHERE date_type > 1"
    )

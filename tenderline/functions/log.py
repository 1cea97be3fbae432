"""Predicates for activity log rows.

A single string column holds state codes, flags and free text, so values are compared as strings and
never cast: '0413' and '413.0' do not match state 413.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline.functions.columns import all_of, holds
from tenderline.functions.text import matches_any
from tenderline.vocabulary import STATE_FIELD


def is_state_change() -> Column:
    """Match rows that record an activity state transition."""
    return matches_any("field_name", STATE_FIELD)


def enters_state(*states: int) -> Column:
    """Match transitions into any of `states`."""
    return is_state_change() & matches_any("new_value", *states)


def sets_flag(*flags: str) -> Column:
    """Match rows that set any of `flags` to true."""
    return matches_any("field_name", *flags) & matches_any("new_value", "1", "true")


@dataclass(frozen=True)
class LogPattern:
    """A filter for log rows that set one of `flags`, or for state transitions if `flags` is empty.

    Rows must also satisfy every other attribute that is set.

    Attributes:
        old: The source state.
        new: The target state.
        not_new: A target state to exclude. Rows with a null new value are not excluded.
        activity_type: The entity type that the row is logged under.
        element: The form element in which the change was made.
    """

    flags: tuple[str, ...] = ()
    old: int | None = None
    new: int | None = None
    not_new: int | None = None
    activity_type: int | None = None
    element: int | None = None

    def condition(self) -> Column:
        """Build the predicate that matches log rows against this pattern."""
        conditions = [sets_flag(*self.flags) if self.flags else is_state_change()]
        if self.old is not None:
            conditions.append(matches_any("old_value", self.old))
        if self.new is not None:
            conditions.append(matches_any("new_value", self.new))
        if self.not_new is not None:
            conditions.append(~holds(matches_any("new_value", self.not_new)))
        if self.activity_type is not None:
            conditions.append(F.col("activity_type") == self.activity_type)
        if self.element is not None:
            conditions.append(F.col("element_code") == self.element)
        return all_of(conditions)

"""Working-day arithmetic as constant-time array lookups."""

from collections.abc import Callable, Mapping
from copy import copy
from datetime import date, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline.functions.columns import constant_array, named, let
from tenderline.vocabulary import WORKDAY_CALENDAR

MAX_CALENDAR_DAYS = 200 * 366
EPOCH = date(1970, 1, 1)


class WorkCalendar:
    """Column expressions over a calendar of working and non-working days.

    The calendar is indexed into constant arrays: the cumulative working-day count for each date,
    and the date of each working day. Adding working days takes one lookup in each, so a chain
    of milestones needs neither a join nor a shuffle. Array size depends only on the date range,
    not on the data volume.
    """

    def __init__(self, workday_flags: Mapping[date, bool]):
        self._days = frozenset(workday_flags.items())
        start = min(workday_flags, default=EPOCH)
        self._length = (max(workday_flags, default=EPOCH) - start).days + 1
        if self._length > MAX_CALENDAR_DAYS:
            raise ValueError(f"work_calendar spans more than {MAX_CALENDAR_DAYS} days")

        # Index 0 of each array is a sentinel for dates before the start of the calendar.
        days = [start + timedelta(offset) for offset in range(-1, self._length)]
        ordinals = list(accumulate(int(workday_flags.get(day, False)) for day in days))
        arrays = {
            "passed": ordinals,
            "passed_if_listed": [
                count if day in workday_flags else None
                for day, count in zip(days, ordinals)
            ],
            "epoch_days": [
                None,
                *((day - EPOCH).days for day in days if workday_flags.get(day)),
            ],
        }
        self._index = F.struct(
            named(**{name: constant_array(arrays[name], "int") for name in arrays})
        )
        self._origin = F.lit(days[0])

    def __eq__(self, other: object) -> bool:
        return isinstance(other, WorkCalendar) and self._days == other._days

    def __hash__(self) -> int:
        return hash(self._days)

    def __repr__(self) -> str:
        return f"WorkCalendar({dict(sorted(self._days))})"

    @classmethod
    def read(cls, calendar_df: DataFrame) -> "WorkCalendar":
        """Load the `work_calendar` table, where `calendar_date` equals `working_date` on working days."""
        days_df = calendar_df.select(
            "calendar_date", F.equal_null("calendar_date", "working_date")
        )
        return cls(dict(days_df.take(MAX_CALENDAR_DAYS + 1)))

    def working_days(self, start: date, end: date) -> list[date]:
        """Return the sorted working days from `start` to `end`, inclusive."""
        return sorted(
            day for day, is_workday in self._days if is_workday and start <= day <= end
        )

    def shared_by(self, build_expr: Callable[["WorkCalendar"], Column]) -> Column:
        """Call `build_expr` with a calendar whose arrays are bound once instead of inlined per lookup."""

        def build_with_index(index: Column) -> Column:
            calendar = copy(self)
            calendar._index = index
            return build_expr(calendar)

        return let(self._index, build_with_index)

    def ordinal(self, day: Column) -> Column:
        """Count the working days up to and including `day`, which need not be in the calendar."""
        offset = F.least(
            F.greatest(F.datediff(day, self._origin), F.lit(0)), F.lit(self._length)
        )
        return F.when(day.isNotNull(), F.get(self._index.passed, offset))

    def workday(self, ordinal: Column) -> Column:
        """Return the working day at the 1-based `ordinal`, or null if it is out of range."""
        return F.date_from_unix_date(F.get(self._index.epoch_days, ordinal))

    def after(self, count: Column | int, day: Column) -> Column:
        """Return the `count`-th working day after `day`. Assumes `count` is positive.

        The result is null if `day` is not in the calendar or too few working days follow it.
        """
        return self.workday(self._listed_ordinal(day) + count)

    def add(self, count: Column | int, day: Column) -> Column:
        """Like `after`, but a zero `count` returns `day` if it is in the calendar and a negative one null."""
        count = F.lit(count)
        is_same_day = (count == 0) & self.is_listed(day)
        return F.when(count.between(1, self._length), self.after(count, day)).when(
            is_same_day, day
        )

    def is_listed(self, day: Column) -> Column:
        """Check whether `day` is in the calendar, as a working or non-working day. Never null."""
        return self._listed_ordinal(day).isNotNull()

    def between(self, start: Column, end: Column) -> Column:
        """Count the working days from `start` (exclusive) to `end` (inclusive); 0 if `end <= start`."""
        return F.when(end > start, self.ordinal(end) - self.ordinal(start)).when(
            end <= start, 0
        )

    def roll(self, day: Column) -> Column:
        """Return the first working day on or after `day`, or `day` itself if there is none."""
        return F.coalesce(self.workday(self.ordinal(F.date_sub(day, 1)) + 1), day)

    def next_weekly_slot(self, day: Column, weekday: str = "Monday") -> Column:
        """Return the first `weekday` strictly after `day`, rolled forward to a working day."""
        return self.roll(F.next_day(day, weekday))

    def next_half_month_slot(self, day: Column) -> Column:
        """Return the next 1st or 15th of a month strictly after `day`, rolled forward to a working day."""
        next_first = F.date_add(F.last_day(day), 1)
        next_fifteenth = F.date_add(F.last_day(F.date_sub(day, 14)), 15)
        return self.roll(F.least(next_first, next_fifteenth))

    def add_duration(
        self, day: Column, duration: Column, calendar_code: Column
    ) -> Column:
        """Add `duration` to `day`, in working or calendar days depending on `calendar_code`."""
        workday_case = F.when(
            calendar_code == WORKDAY_CALENDAR, self.add(duration, day)
        )
        return workday_case.when(calendar_code.isNotNull(), F.date_add(day, duration))

    def bump(self, day: Column, today: Column | date) -> Column:
        """Return the first working day after `today` if `day <= today`, otherwise `day`."""
        return F.when(day <= today, self.after(1, F.lit(today))).otherwise(day)

    def rebase(self, count: Column | int, day: Column, today: Column | date) -> Column:
        """Add `count` working days to the later of `day` and `today`. A null `day` returns null."""
        return self.add(count, F.when(day <= today, today).otherwise(day))

    def _listed_ordinal(self, day: Column) -> Column:
        return F.get(self._index.passed_if_listed, F.datediff(day, self._origin))

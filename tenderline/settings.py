"""Per-run and per-organisation configuration."""

import tomllib
from dataclasses import dataclass, replace
from datetime import date
from pathlib import Path


@dataclass(frozen=True)
class Settings:
    """Parameters of a forecast run.

    Attributes:
        today: The as-of date of the run. It determines what is overdue and does not filter the input,
            so a run can be reproduced later with the same result.
        link_prefix: Prepended to an activity's code to build the URL of its form.
        chair_accounts: Accounts that may close the budget holder's working group.
        planner_accounts: Accounts that may include a purchase in the schedule regardless of group membership.
        planner_groups: User groups that may include a purchase in the schedule.
        classifier_groups: User groups that may confirm the classifier codes.
        first_schedule_year: Purchases whose schedule ended before this year are not forecast.
        follows_clock: Whether long-running jobs advance `today` with the system clock.
    """

    today: date
    link_prefix: str = ""
    chair_accounts: tuple[str, ...] = ()
    planner_accounts: tuple[str, ...] = ()
    planner_groups: tuple[int, ...] = (42,)
    classifier_groups: tuple[int, ...] = (61, 62, 63)
    first_schedule_year: int = 2021
    follows_clock: bool = False

    @classmethod
    def from_toml(cls, path: str | Path) -> "Settings":
        """Load settings from a TOML file. If `today` is omitted, it tracks the current date."""
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        values = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in config.items()
        }
        return cls(
            **{"today": date.today(), "follows_clock": "today" not in config} | values
        )

    @property
    def rights(self) -> tuple[tuple[str | int, ...], ...]:
        """The permission settings, which are the only settings that the evidence depends on."""
        return (
            self.chair_accounts,
            self.planner_accounts,
            self.planner_groups,
            self.classifier_groups,
        )

    def current(self) -> "Settings":
        """Return these settings, with `today` updated to the current date if `follows_clock` is set."""
        return replace(self, today=date.today()) if self.follows_clock else self

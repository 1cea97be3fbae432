"""Procurement timelines on Spark: milestone history and forecasts for each purchase."""

from tenderline.plans.committees import deliver_committee_dates
from tenderline.plans.corrections import reconcile
from tenderline.plans.extracts import Extracts
from tenderline.plans.refresh import (
    ForecastError,
    RunResult,
    refresh,
    refresh_codes,
    refresh_days,
)
from tenderline.plans.replay import replay
from tenderline.plans.retraction import retract
from tenderline.plans.slack import slack
from tenderline.plans.timeline import statuses, timeline
from tenderline.settings import Settings
from tenderline.sources.history_store import HistoryStore
from tenderline.sources.tables import InputError, Tables
from tenderline.vocabulary import Card

__all__ = [
    "Card",
    "Extracts",
    "ForecastError",
    "HistoryStore",
    "InputError",
    "RunResult",
    "Settings",
    "Tables",
    "deliver_committee_dates",
    "reconcile",
    "refresh",
    "refresh_codes",
    "refresh_days",
    "replay",
    "retract",
    "slack",
    "statuses",
    "timeline",
]

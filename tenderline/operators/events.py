"""Extract events from the activity log and check their authors' permissions."""

from collections.abc import Collection
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import (
    any_of,
    holds,
    named,
    typed_null,
    unprunable_array,
)
from tenderline.functions.log import (
    LogPattern,
    enters_state,
    is_state_change,
    sets_flag,
)
from tenderline.functions.text import normalize_text, matches_any
from tenderline.operators.skew import (
    HotKeys,
    find_hot_keys,
    is_small,
    salted_lookup_join,
)
from tenderline.settings import Settings
from tenderline.sources.scratch import materialize
from tenderline.sources.tables import Tables
from tenderline.vocabulary import PURCHASE_TYPE, REQUEST_TYPE, STATE_BOX, State

RESTRICTED_FLAGS = (v.CLASSIFIER_FLAG, v.INCLUSION_FLAG)

# The columns that determine which events a log row matches.
EVENT_COLUMNS = (
    "activity_id",
    "activity_type",
    "element_code",
    "field_name",
    "old_value",
    "new_value",
    "account",
)

# Epoch day used for events with a null timestamp. Sorts before any real date.
NULL_DATE_SENTINEL = -(2**31)


class Event(Enum):
    """Log events used by the milestone rules."""

    LEFT_PREPARATION = LogPattern(
        old=State.PREPARATION, activity_type=PURCHASE_TYPE, element=STATE_BOX
    )
    PASSED_BACK_OFFICE = LogPattern(
        old=State.BACK_OFFICE,
        not_new=State.PREPARATION,
        activity_type=PURCHASE_TYPE,
        element=STATE_BOX,
    )
    ENTERED_SPECIFICATION = LogPattern(new=State.SPECIFICATION_DRAFT, element=STATE_BOX)
    ENTERED_SPECIFICATION_ANYHOW = LogPattern(new=State.SPECIFICATION_DRAFT)
    PASSED_SPECIFICATION = LogPattern(
        old=State.SPECIFICATION_APPROVAL, element=STATE_BOX
    )
    ENTERED_CLASSIFIER_CHECK = LogPattern(new=State.CLASSIFIER_CHECK)
    CLASSIFIER_CHECKED = LogPattern(flags=(v.CLASSIFIER_FLAG,))
    ENTERED_PRICE_MATCHING = LogPattern(new=State.PRICE_MATCHING, element=STATE_BOX)
    ENTERED_DOCUMENTS = LogPattern(new=State.DOCUMENTS, element=STATE_BOX)
    CHAIR_DECIDED = LogPattern(
        old=State.FINAL_DECISION, new=State.AGREED, activity_type=REQUEST_TYPE
    )
    MANAGEMENT_ACCEPTED = LogPattern(flags=(v.CURATOR_FLAG, v.MANAGEMENT_FLAG))
    INCLUDED_IN_SCHEDULE = LogPattern(flags=(v.INCLUSION_FLAG,))
    PUBLICATION_APPROVED = LogPattern(flags=(v.PUBLICATION_FLAG,))
    AGREED = LogPattern(new=State.AGREED)
    AGREED_AS_REQUEST = LogPattern(new=State.AGREED, activity_type=REQUEST_TYPE)

    def last_day(self) -> Column:
        """Return this event's latest date from an `event_digest` row, or null if it has no dated occurrence."""
        epoch_day = self._digested()
        return F.when(epoch_day != NULL_DATE_SENTINEL, F.date_from_unix_date(epoch_day))

    def occurred(self) -> Column:
        """Return whether an `event_digest` row contains this event, with or without a date; never null."""
        return self._digested().isNotNull()

    def _digested(self) -> Column:
        return F.get("events", list(Event).index(self))


def event_digest(
    tables: Tables, settings: Settings, events: Collection[Event] = tuple(Event)
) -> DataFrame:
    """Aggregate the log to one row per `activity_id`. Read the result with the `Event` methods.

    Restricted events are included only if their author was authorized.
    """
    conditions = {event: event.value.condition() for event in Event if event in events}
    if Event.CHAIR_DECIDED in events:
        conditions[Event.CHAIR_DECIDED] &= matches_any(
            "account", *settings.chair_accounts
        )
    epoch_day = F.coalesce(
        F.unix_date(F.to_date("logged_at")), F.lit(NULL_DATE_SENTINEL)
    )
    event_days = {
        event.name: F.when(condition, epoch_day)
        for event, condition in conditions.items()
    }
    df = tables.activity_log.where(
        F.isnotnull("activity_id") & _event_prefilter(conditions)
    )
    df = df.select("activity_id", _approver_account(), *named(**event_days))
    if checks := {
        event.name: check
        for event, check in _build_permission_checks(settings).items()
        if event in events
    }:
        authorized_days = {
            name: F.when(check, F.col(name)) for name, check in checks.items()
        }
        df = _join_permissions(df, event_days, tables, settings).withColumns(
            authorized_days
        )

    latest_days = unprunable_array(
        [F.max(event.name) if event in events else typed_null("int") for event in Event]
    )
    return df.groupBy("activity_id").agg(latest_days.alias("events"))


def filter_candidate_events(log: DataFrame) -> DataFrame:
    """Filter and normalize the log to the data `event_digest` needs, without changing its result."""
    needs_account = (
        matches_any("field_name", *RESTRICTED_FLAGS)
        | Event.CHAIR_DECIDED.value.condition()
    )
    normalized = {
        name: normalize_text(name) for name in ("field_name", "old_value", "new_value")
    }
    normalized["account"] = F.when(needs_account, normalize_text("account"))
    normalized["logged_at"] = F.to_date("logged_at").cast("timestamp_ntz")
    return log.where(F.isnotnull("activity_id") & _event_prefilter(Event)).withColumns(
        normalized
    )


def filter_approval_events(log: DataFrame) -> DataFrame:
    """Return the rows that need a permission lookup in `event_digest`, with `account` normalized."""
    return log.where(matches_any("field_name", *RESTRICTED_FLAGS)).withColumn(
        "account", normalize_text("account")
    )


def get_latest_event_dates(
    log: DataFrame, id_column: str, **patterns: LogPattern
) -> DataFrame:
    """Return the latest date of each pattern for every activity with a match, keyed by `id_column`."""
    conditions = {name: pattern.condition() for name, pattern in patterns.items()}
    dates = {
        name: F.max(F.when(condition, F.to_date("logged_at")))
        for name, condition in conditions.items()
    }
    return (
        log.where(any_of(conditions.values()))
        .groupBy(F.col("activity_id").alias(id_column))
        .agg(*named(**dates))
    )


def get_account_permissions(users: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per normalized `account` with a non-deleted user in a classifier or planner group."""
    is_classifier = any_of(
        F.array_contains("group_codes", group) for group in settings.classifier_groups
    )
    is_planner = any_of(
        F.array_contains("group_codes", group) for group in settings.planner_groups
    )
    return (
        users.where(~F.col("is_deleted") & (is_classifier | is_planner))
        .groupBy(normalize_text("account").alias("account"))
        .agg(
            F.bool_or(is_classifier).alias("is_classifier"),
            F.bool_or(is_planner).alias("is_planner"),
        )
    )


def get_restricted_approvals(
    log: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Return deduplicated log rows that set a restricted flag, with an `is_authorized` column."""
    approvals = log.where(sets_flag(*RESTRICTED_FLAGS)).select(
        "log_id",
        "activity_id",
        *named(flag=normalize_text("field_name"), account=normalize_text("account")),
        "logged_at",
    )
    checks = _build_permission_checks(settings)
    is_classifier_flag = matches_any("flag", v.CLASSIFIER_FLAG)
    is_authorized = F.when(
        is_classifier_flag, checks[Event.CLASSIFIER_CHECKED]
    ).otherwise(checks[Event.INCLUDED_IN_SCHEDULE])
    hot_keys = find_hot_keys(approvals, "account")
    joined = salted_lookup_join(
        approvals.distinct(),
        get_account_permissions(users, settings),
        "account",
        "left",
        hot_keys,
        "log_id",
    )
    return joined.select(*approvals.columns, is_authorized.alias("is_authorized"))


def summarize_events(log: DataFrame) -> DataFrame:
    """Return the count and latest date of each state entry, state exit and flag-set event per activity."""
    is_transition = is_state_change()
    subjects = {
        "entered": F.when(is_transition, normalize_text("new_value")),
        "left": F.when(is_transition, normalize_text("old_value")),
        "set": F.when(~is_transition, normalize_text("field_name")),
    }
    return (
        log.where(F.isnotnull("activity_id") & (is_transition | sets_flag(*v.FLAGS)))
        .select("log_id", "activity_id", *named(day=F.to_date("logged_at"), **subjects))
        .distinct()
        .unpivot(["activity_id", "day"], list(subjects), "event", "subject")
        .where("subject IS NOT NULL")
        .groupBy("activity_id", "event", "subject")
        .agg(F.count("*").alias("occurrences"), F.max("day").alias("last_date"))
    )


def get_state_entries(log: DataFrame) -> DataFrame:
    """Return timestamped state transitions. The target `state` is normalized text and may be invalid.

    Rows delivered more than once are not deduplicated.
    """
    transitions = _dated(log).where(is_state_change() & F.isnotnull("new_value"))
    return transitions.select(
        "activity_id", "logged_at", "log_id", normalize_text("new_value").alias("state")
    )


def get_listed_state_entries(log: DataFrame, state_codes: Collection[int]) -> DataFrame:
    """Like `get_state_entries`, but limited to `state_codes` and with the state as an integer `state_code`."""
    state_code = F.col("new_value").try_cast("int").alias("state_code")
    return (
        _dated(log)
        .where(enters_state(*state_codes))
        .select("activity_id", "logged_at", "log_id", state_code)
    )


def find_hot_activities(log: DataFrame) -> HotKeys:
    """Find the hot `activity_id` keys in the log, scanning only that column."""
    return find_hot_keys(log.where("activity_id IS NOT NULL"), "activity_id")


def _approver_account() -> Column:
    """Return the normalized `account` for restricted-flag rows, or null where no permission lookup is needed."""
    return F.when(
        matches_any("field_name", *RESTRICTED_FLAGS), normalize_text("account")
    ).alias("account")


def _dated(log: DataFrame) -> DataFrame:
    return log.where("activity_id IS NOT NULL AND logged_at IS NOT NULL")


def _build_permission_checks(settings: Settings) -> dict[Event, Column]:
    """Build an authorization predicate per restricted event, for rows joined to their account permissions."""
    is_listed_planner = matches_any("account", *settings.planner_accounts)
    return {
        Event.CLASSIFIER_CHECKED: holds("is_classifier"),
        Event.INCLUDED_IN_SCHEDULE: holds(F.col("is_planner") | is_listed_planner),
    }


def _event_prefilter(events: Collection[Event]) -> Column:
    """Build a cheap predicate that keeps at least all rows matching any of `events`."""
    patterns = [event.value for event in events]
    entered_states = sorted({pattern.new for pattern in patterns if pattern.new})
    exited_states = sorted(
        {pattern.old for pattern in patterns if pattern.old and not pattern.new}
    )
    flags = [flag for pattern in patterns for flag in pattern.flags]
    is_relevant_transition = matches_any("new_value", *entered_states) | matches_any(
        "old_value", *exited_states
    )
    return F.when(is_state_change(), is_relevant_transition).otherwise(
        matches_any("field_name", *flags)
    )


def _join_permissions(
    df: DataFrame, day_columns: Collection[str], tables: Tables, settings: Settings
) -> DataFrame:
    """Join each `account` to its permissions.

    If the join requires a shuffle, the log is scanned once and pre-aggregated to the latest `day_columns` per
    activity and account. Hot accounts are detected on that result, and rows with a null account bypass the join.
    """
    permissions = get_account_permissions(tables.user_account, settings)
    if is_small(permissions):
        return df.join(F.broadcast(permissions), "account", "left")
    by_author = df.groupBy("activity_id", "account").agg(
        *(F.max(column).alias(column) for column in day_columns)
    )
    by_author = materialize(by_author, "authors")
    joined = salted_lookup_join(
        by_author.where("account IS NOT NULL"),
        permissions,
        "account",
        "left",
        row_id="activity_id",
    )
    return joined.unionByName(
        by_author.where("account IS NULL"), allowMissingColumns=True
    )

"""Business rules that define each card's applicability, actual date and forecast date.

Rules read the columns that `evidence.gather` provides. Null conditions are treated as false.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tenderline import vocabulary as v
from tenderline.functions.columns import is_in, zero_if_null
from tenderline.functions.purchases import (
    ends_in_contract,
    examination_days,
    has_back_office,
    is_executive_type,
    is_single_supplier,
    is_special,
    is_tender,
    needs_oversight,
    notice_days,
)
from tenderline.operators.events import Event
from tenderline.operators.lots import examination_indication
from tenderline.plans.estimates import (
    Estimate,
    choose_estimate,
    coalesce_estimates,
    latest_estimate,
    observed_estimate,
)
from tenderline.plans.evidence import Dependency, Request, Source
from tenderline.plans.milestones import Marker, Milestone, Plan, Meeting
from tenderline.plans.run import RuleFunction, Run
from tenderline.vocabulary import (
    MILLION,
    STATE_LEAD_DAYS,
    Card,
    Error,
    State,
    StateName,
)

# Cards due a fixed number of working days after an anchor card: (anchor, days).
FIXED_LEAD_TIMES = {
    Card.BACK_OFFICE: (Card.PREPARATION, STATE_LEAD_DAYS[State.BACK_OFFICE]),
    Card.LOT_EXPORT: (Card.SCHEDULE_INCLUSION, 1),
    Card.MAYOR: (Card.COMMITTEE, 14),
    Card.BIDS_CLOSE: (Card.NOTICE_PUBLISHED, 15),
    Card.CONTRACT_SIGNED: (Card.FINAL_PROTOCOL, 11),
}


@dataclass(frozen=True)
class Rule:
    """A card's rule function and its evidence dependencies."""

    state: RuleFunction
    needs: frozenset[Dependency]


RULES: dict[Card, Rule] = {}


def rule(
    card: Card, *dependencies: Dependency
) -> Callable[[RuleFunction], RuleFunction]:
    """Register the decorated function as the rule for `card`, along with its evidence `dependencies`."""

    def register(rule_fn: RuleFunction) -> RuleFunction:
        RULES[card] = Rule(rule_fn, frozenset(dependencies))
        return rule_fn

    return register


@rule(Card.PREPARATION, Source.AMOUNTS, Event.LEFT_PREPARATION)
def preparation(run: Run) -> Milestone:
    """Forecast the end of preparation from the latest price change."""
    start = observed_estimate(F.col("start_date"), "price_change")
    return Milestone(
        fact=Event.LEFT_PREPARATION.last_day(),
        forecast=run.after(STATE_LEAD_DAYS[State.PREPARATION], start),
    )


@rule(Card.BACK_OFFICE, Event.PASSED_BACK_OFFICE)
def back_office(run: Run) -> Milestone:
    """Mark the back-office review complete when the purchase is forwarded, but not when it is returned."""
    return Milestone(
        applies=has_back_office(),
        fact=Event.PASSED_BACK_OFFICE.last_day(),
        forecast=_fixed_lead_estimate(run, Card.BACK_OFFICE),
    )


@rule(
    Card.SPECIFICATION,
    Request.SPECIFICATION,
    Event.ENTERED_SPECIFICATION,
    Event.PASSED_SPECIFICATION,
)
def specification(run: Run) -> Milestone:
    """Forecast the specification, using the next working day if drafting has already started."""
    start = _state_entry_estimate(Event.ENTERED_SPECIFICATION)
    request_link = run.link(Request.SPECIFICATION.newest().code)
    return Milestone(
        applies=_has_specification(),
        fact=Event.PASSED_SPECIFICATION.last_day(),
        forecast=choose_estimate(
            (start.day <= run.today, run.from_today(1)),
            otherwise=run.after(STATE_LEAD_DAYS[State.SPECIFICATION_DRAFT], start),
        ),
        fact_link=request_link,
        forecast_link=request_link,
    )


@rule(
    Card.CLASSIFIER_CHECK,
    Source.STATE,
    Request.SPECIFICATION,
    Event.CLASSIFIER_CHECKED,
    Event.ENTERED_CLASSIFIER_CHECK,
    Event.ENTERED_SPECIFICATION,
    Event.ENTERED_SPECIFICATION_ANYHOW,
)
def classifier_check(run: Run) -> Milestone:
    """Forecast the classifier check, which runs alongside the back-office review or specification, if any."""
    lead_days = STATE_LEAD_DAYS[State.CLASSIFIER_CHECK]
    entered_specification = is_special() & Event.ENTERED_SPECIFICATION_ANYHOW.occurred()
    return Milestone(
        fact=Event.CLASSIFIER_CHECKED.last_day(),
        forecast=choose_estimate(
            (
                F.col("awaits_classifier"),
                run.after(
                    lead_days, _state_entry_estimate(Event.ENTERED_CLASSIFIER_CHECK)
                ),
            ),
            (has_back_office(), run.estimate(Card.BACK_OFFICE)),
            (entered_specification, run.estimate(Card.SPECIFICATION)),
            otherwise=run.after(lead_days, Card.PREPARATION),
        ),
        fact_link=F.when(
            _has_specification(), run.link(Request.SPECIFICATION.newest().code)
        ),
    )


@rule(Card.PREPARATION_MARKER)
@rule(Card.PUBLICATION_MARKER)
def common_marker(run: Run) -> Marker:
    """Show the preparation and publication markers for every purchase."""
    return Marker()


@rule(
    Card.PRICE_APPROVAL,
    Source.STATE,
    Source.AMOUNTS,
    Request.PRICE,
    Request.AGREED_PRICE,
    Event.ENTERED_PRICE_MATCHING,
)
def price_approval(run: Run) -> Milestone:
    """Take the actual date from the agreed price justification, even if a newer request is still open."""
    request = Request.PRICE.newest()
    agreed_request = Request.AGREED_PRICE.newest()
    no_request_anchor = choose_estimate(
        (
            run.codes.is_state(StateName.PRICE_MATCHING),
            _state_entry_estimate(Event.ENTERED_PRICE_MATCHING),
        ),
        (has_back_office(), run.estimate(Card.BACK_OFFICE)),
        otherwise=run.estimate(Card.CLASSIFIER_CHECK),
    )
    return Milestone(
        applies=(
            (F.col("plan_total") > 3 * MILLION)
            & (F.col("determination_method") != v.UNREVIEWED_PRICE_METHOD)
            & (~is_single_supplier() | is_in("supplier_basis", v.PRICE_APPROVAL_BASES))
        ),
        fact=agreed_request.proven_date,
        forecast=choose_estimate(
            (
                request.isNull(),
                run.after(STATE_LEAD_DAYS[State.PRICE_MATCHING], no_request_anchor),
            ),
            (run.is_in(request, StateName.DRAFT), run.from_today(5)),
            (
                run.is_in(request, StateName.ON_AGREEMENT, StateName.FIXING_REMARKS),
                _review_deadline_estimate(request),
            ),
            (run.is_in(request, *v.REWORKED_REQUEST_STATES), run.from_today(2)),
        ),
        fact_link=run.link(agreed_request.code),
        forecast_link=run.link(request.code),
    )


@rule(
    Card.DOCUMENTS,
    Source.STATE,
    Source.AMOUNTS,
    Request.DOCUMENTS,
    Event.ENTERED_DOCUMENTS,
)
def documents(run: Run) -> Milestone:
    """Mark the tender documents complete on agreement or, for large purchases, on approval without a veto."""
    request = Request.DOCUMENTS.newest()
    owner = F.col("owner_code")
    is_small = (owner == v.SELF_APPROVING_OWNER) | (
        zero_if_null("amount") < 3 * MILLION
    )
    lead_days = F.when(owner.isin(*v.LONG_APPROVAL_OWNERS), 9).otherwise(
        STATE_LEAD_DAYS[State.DOCUMENTS]
    )
    upstream_cards = (
        Card.PRICE_APPROVAL,
        Card.BACK_OFFICE,
        Card.SPECIFICATION,
        Card.CLASSIFIER_CHECK,
    )
    no_request_estimate = choose_estimate(
        (
            run.codes.is_state(StateName.DOCUMENTS),
            run.after(lead_days, _state_entry_estimate(Event.ENTERED_DOCUMENTS)),
        ),
        otherwise=coalesce_estimates(
            *(run.after(lead_days, card) for card in upstream_cards)
        ),
    )

    def add_pending_step_days(day: Column) -> Column:
        return run.calendar.add(2 * request.pending_steps.cast("int"), day)

    deadline = run.not_before_today(_review_deadline_estimate(request))
    request_link = run.link(request.code)
    return Milestone(
        fact=(
            F.when(
                is_small,
                F.when(run.is_in(request, StateName.AGREED), request.agreed_date),
            )
            .when(request.is_vetoed, request.agreed_date)
            .otherwise(request.approved_date)
        ),
        forecast=choose_estimate(
            (request.isNull(), no_request_estimate),
            (run.is_in(request, StateName.DRAFT), run.from_today(lead_days - 1)),
            (
                run.is_in(request, *v.REWORKED_REQUEST_STATES),
                run.from_today(lead_days - 3),
            ),
            (
                run.is_in(request, StateName.ON_AGREEMENT),
                run.after(lead_days - 3, deadline),
            ),
            (
                run.is_in(request, StateName.FINAL_DECISION),
                deadline.moved(add_pending_step_days),
            ),
        ),
        fact_link=request_link,
        forecast_link=request_link,
    )


@rule(Card.BUDGET_GROUP, Source.AMOUNTS, Request.DOCUMENTS, Event.CHAIR_DECIDED)
def budget_group(run: Run) -> Milestone:
    """Forecast the budget working group's decision from the tender documents request."""
    request = Request.DOCUMENTS.newest()
    is_rejected = request.last_step_rejected.eqNullSafe(True)
    is_decision_pending = run.is_in(request, StateName.FINAL_DECISION) & ~is_rejected
    request_link = run.link(request.code)
    return Milestone(
        applies=(F.col("estimate_total") >= 3 * MILLION)
        & (F.col("owner_code") != v.SELF_APPROVING_OWNER),
        fact=Event.CHAIR_DECIDED.last_day(),
        forecast=choose_estimate(
            (
                is_decision_pending,
                run.after(2, run.not_before_today(_review_deadline_estimate(request))),
            ),
            (
                run.is_in(request, StateName.VOTING),
                observed_estimate(request.vote_date, "vote_deadline"),
            ),
            otherwise=run.after(2, Card.DOCUMENTS),
        ),
        fact_link=request_link,
        forecast_link=request_link,
    )


@rule(Card.EARLY_CHANGE, Request.EARLY_CHANGE)
def early_change(run: Run) -> Milestone:
    """Forecast a pre-export change request, allowing one day less if another request is also open."""
    lead_days = F.when(F.col("has_other_open_request"), 1).otherwise(2)
    return _change_request_milestone(run, Request.EARLY_CHANGE.newest(), lead_days)


@rule(Card.MANAGEMENT, Event.MANAGEMENT_ACCEPTED)
def management(run: Run) -> Milestone:
    """Forecast management acceptance on the last approval date. A revoked acceptance has no actual date."""
    is_accepted = F.col("is_approved_ave") | F.col("is_approved_curator")
    approval = coalesce_estimates(
        run.estimate(Card.BUDGET_GROUP), run.estimate(Card.DOCUMENTS)
    )
    return Milestone(
        fact=F.when(is_accepted, Event.MANAGEMENT_ACCEPTED.last_day()),
        forecast=latest_estimate(approval, run.estimate(Card.EARLY_CHANGE)),
    )


@rule(Card.SCHEDULE_INCLUSION, Event.INCLUDED_IN_SCHEDULE)
def schedule_inclusion(run: Run) -> Milestone:
    """Forecast inclusion in the schedule on the latest date of the upstream milestones."""
    upstream_cards = (
        Card.MANAGEMENT,
        Card.EARLY_CHANGE,
        Card.BUDGET_GROUP,
        Card.DOCUMENTS,
    )
    return Milestone(
        fact=F.when(
            F.col("is_approved_plan_purchase"), Event.INCLUDED_IN_SCHEDULE.last_day()
        ),
        forecast=latest_estimate(*map(run.estimate, upstream_cards)),
    )


@rule(Card.LOT_EXPORT, Source.LOTS)
def lot_export(run: Run) -> Milestone:
    """Mark the lot as exported once it appears in the catalog."""
    return Milestone(
        fact=F.col("export_date"), forecast=_fixed_lead_estimate(run, Card.LOT_EXPORT)
    )


@rule(Card.EXECUTIVE_REVIEW, Source.AMOUNTS, Source.SITTINGS)
def executive_review(run: Run) -> Meeting:
    """Schedule the executive office meeting for the Monday after the export."""
    is_large = F.isnotnull("type_group") & (F.col("amount") >= 3 * MILLION)
    return Meeting(
        applies=~is_single_supplier() & (is_executive_type() | is_large),
        scheduled=run.estimate(Card.LOT_EXPORT).moved(run.calendar.next_weekly_slot),
    )


@rule(Card.OVERSIGHT, Source.SITTINGS)
def oversight(run: Run) -> Meeting:
    """Schedule the oversight committee meeting two working days after the export."""
    return Meeting(applies=needs_oversight(), scheduled=run.after(2, Card.LOT_EXPORT))


@rule(Card.EXAMINATION, Source.AMOUNTS, Source.LOTS)
def examination(run: Run) -> Milestone:
    """Forecast the price examination from the purchase's preceding review stage."""
    amount = F.col("amount")
    last_review = choose_estimate(
        (needs_oversight(), run.estimate(Card.OVERSIGHT)),
        (is_single_supplier(), run.estimate(Card.LOT_EXPORT)),
        (
            is_executive_type() | (amount >= 100 * MILLION),
            run.estimate(Card.EXECUTIVE_REVIEW),
        ),
        otherwise=run.estimate(Card.COMMITTEE_GROUP),
    )
    return Milestone(
        applies=amount >= 10 * MILLION,
        fact=F.col("conclusion_date"),
        forecast=run.after(examination_days(amount), last_review),
        indication=examination_indication(run.codes),
    )


@rule(Card.MAYOR, Source.AMOUNTS, Event.PUBLICATION_APPROVED)
def mayor(run: Run) -> Milestone:
    """Take the actual date from the mayor's approval, even if the flag was later cleared."""
    return Milestone(
        applies=F.col("amount") > 500 * MILLION,
        fact=Event.PUBLICATION_APPROVED.last_day(),
        forecast=_fixed_lead_estimate(run, Card.MAYOR),
    )


@rule(Card.LATE_CHANGE, Request.LATE_CHANGE)
def late_change(run: Run) -> Milestone:
    """Forecast the latest post-export change request across its four request threads."""
    return _change_request_milestone(run, Request.LATE_CHANGE.newest(), 2)


@rule(Card.REVIEW_MARKER)
def review_marker(run: Run) -> Marker:
    """Show the marker once the purchase has an active card on the external review tab."""
    review_cards = run.codes.cards.live().where(
        lambda card: card.tab_no == v.EXTERNAL_REVIEW_TAB
    )
    return Marker(is_due=run.has_any(review_cards.codes))


@rule(Card.SCHEDULE_PUBLISHED, Source.AMOUNTS, Event.PUBLICATION_APPROVED)
def schedule_published(run: Run) -> Milestone:
    """Forecast schedule publication three working days after the next cutoff (the 1st or the 15th)."""
    amount = F.col("amount")
    is_published = F.col("is_approved_plan")
    needs_review = amount >= 3 * MILLION
    last_review = choose_estimate(
        (amount >= 10 * MILLION, run.estimate(Card.EXAMINATION)),
        (needs_oversight(), run.estimate(Card.OVERSIGHT)),
        (needs_review & is_executive_type(), run.estimate(Card.EXECUTIVE_REVIEW)),
        (needs_review, run.estimate(Card.COMMITTEE_GROUP)),
        otherwise=run.estimate(Card.LOT_EXPORT),
    )
    return Milestone(
        is_done=is_published,
        fact=F.when(is_published, Event.PUBLICATION_APPROVED.last_day()),
        forecast=run.after(3, last_review.moved(run.calendar.next_half_month_slot)),
    )


@rule(Card.NOTICE_PUBLISHED, Source.AMOUNTS)
def notice_published(run: Run) -> Milestone:
    """Forecast the notice. Mid-sized tenders require a committee date and also depend on the schedule."""
    amount = F.col("amount")
    committee = run.estimate(Card.COMMITTEE)
    schedule = run.estimate(Card.SCHEDULE_PUBLISHED)
    anchor = choose_estimate(
        (amount > 500 * MILLION, run.estimate(Card.MAYOR)),
        ((amount < 3 * MILLION) | (schedule.day > committee.day), schedule),
        otherwise=committee,
    )
    return Milestone(
        applies=~is_single_supplier(),
        plan=Plan(F.col("limit_date")),
        fact=F.col("publishing_date"),
        forecast=run.after(notice_days(amount), anchor),
    )


@rule(Card.BIDS_CLOSE, Source.LOTS)
def bids_close(run: Run) -> Milestone:
    """Use the catalog's bid closing date as the actual date, even if it is in the future."""
    return Milestone(
        applies=is_tender(),
        fact=F.col("bids_close_date"),
        forecast=_fixed_lead_estimate(run, Card.BIDS_CLOSE),
    )


@rule(Card.FINAL_PROTOCOL, Source.AMOUNTS)
def final_protocol(run: Run) -> Milestone:
    """Forecast the end of bid evaluation, which is longest for large auctions and shortest for small ones."""
    lead_days = (
        F.when(F.col("placing_method") == v.CONTEST, 7)
        .when(F.coalesce("plan_total", "forecast_total") > MILLION, 9)
        .otherwise(3)
    )
    return Milestone(
        applies=is_tender(),
        fact=F.col("final_protocol_date"),
        forecast=run.after(lead_days, Card.BIDS_CLOSE),
    )


@rule(Card.TENDER_MARKER)
def tender_marker(run: Run) -> Marker:
    """Show the marker for tenders."""
    return Marker(is_tender())


@rule(
    Card.DRAFT_CONTRACT,
    Request.ANY_CONTRACT,
    Request.TENDER_CONTRACT,
    Request.DIRECT_CONTRACT,
)
def draft_contract(run: Run) -> Milestone:
    """Take the actual date from any contract request thread, and the forecast from the purchase method's thread."""
    is_direct = is_single_supplier()
    latest_request = Request.ANY_CONTRACT.newest()
    request = F.when(is_direct, Request.DIRECT_CONTRACT.newest()).otherwise(
        Request.TENDER_CONTRACT.newest()
    )
    is_agreed = run.is_in(latest_request, StateName.AGREED)
    return Milestone(
        applies=ends_in_contract(),
        is_done=is_agreed,
        fact=F.when(is_agreed, latest_request.agreed_date),
        forecast=choose_estimate(
            (
                request.isNull(),
                run.after(F.when(is_direct, 1).otherwise(3), _award_estimate(run)),
            ),
            otherwise=_request_decision_estimate(
                run, request, F.when(is_direct, 1).otherwise(2)
            ),
        ),
        moves_overdue=request.isNull() | run.is_in(request, StateName.ON_AGREEMENT),
        forecast_link=run.link(request.code),
    )


@rule(Card.CONTRACT_SIGNED)
def contract_signed(run: Run) -> Milestone:
    """Forecast signing from the award date, regardless of the draft contract's status."""
    _, lead_days = FIXED_LEAD_TIMES[Card.CONTRACT_SIGNED]
    return Milestone(
        applies=ends_in_contract(),
        fact=F.col("finish_date"),
        forecast=run.after(lead_days, _award_estimate(run)),
    )


@rule(Card.CONTRACT_MARKER)
def contract_marker(run: Run) -> Marker:
    """Show the marker for purchases that end in a contract."""
    return Marker(ends_in_contract())


@rule(Card.EXECUTION, Source.CODE, Source.CHECKPOINTS)
def execution(run: Run) -> Milestone:
    """Forecast completion from the contract's checkpoints if it has an end date, otherwise from its duration."""
    contract_end = F.col("contract_end_date")
    calendar_code = F.col("calendar_code")
    is_calendar_missing = contract_end.isNull() & calendar_code.isNull()

    def add_duration(day: Column) -> Column:
        return run.calendar.add_duration(day, F.col("duration_days"), calendar_code)

    return Milestone(
        applies=ends_in_contract(),
        plan=Plan(
            F.col("execution_date"),
            revision=contract_end,
            link=run.link("code", v.PLAN_VIEW),
        ),
        fact=F.col("completed_date"),
        forecast=choose_estimate(
            (
                contract_end.isNotNull(),
                observed_estimate(F.col("last_plan_date"), "checkpoint_plan"),
            ),
            otherwise=run.estimate(Card.CONTRACT_SIGNED).moved(add_duration),
        ),
        moves_overdue=False,
        no_forecast_error=F.when(
            is_calendar_missing, Error.MISSING_CALENDAR_ID
        ).otherwise(Error.MISSING_ANCHOR),
    )


def _has_specification() -> Column:
    return is_special() & Event.ENTERED_SPECIFICATION.occurred()


def _state_entry_estimate(event: Event) -> Estimate:
    return observed_estimate(event.last_day(), "state_entry")


def _review_deadline_estimate(request: Column) -> Estimate:
    return observed_estimate(request.deadline_date, "review_deadline")


def _fixed_lead_estimate(run: Run, card: Card) -> Estimate:
    anchor, lead_days = FIXED_LEAD_TIMES[card]
    return run.after(lead_days, anchor)


def _award_estimate(run: Run) -> Estimate:
    """Estimate the award date: schedule publication for a single supplier, otherwise the final protocol."""
    return choose_estimate(
        (is_single_supplier(), run.estimate(Card.SCHEDULE_PUBLISHED)),
        otherwise=run.estimate(Card.FINAL_PROTOCOL),
    )


def _request_decision_estimate(
    run: Run, request: Column, lead_days: Column | int
) -> Estimate:
    """Estimate the decision date of a change or draft contract. Inactive requests use their creation date."""
    created = observed_estimate(request.created_date, "request_created")
    version = request.card_version
    is_draft = run.is_in(request, StateName.DRAFT)
    return choose_estimate(
        (
            run.is_in(request, StateName.ON_AGREEMENT),
            coalesce_estimates(_review_deadline_estimate(request), created),
        ),
        (is_draft & (version > 1), run.from_today(lead_days)),
        (
            is_draft & (version == 1),
            run.after(lead_days, run.not_before_today(created)),
        ),
        otherwise=created,
    )


def _change_request_milestone(
    run: Run, request: Column, lead_days: Column | int
) -> Milestone:
    is_agreed = run.is_in(request, StateName.AGREED)
    request_link = run.link(request.code)
    return Milestone(
        applies=request.isNotNull(),
        is_done=is_agreed,
        fact=F.when(is_agreed, request.agreed_date),
        forecast=_request_decision_estimate(run, request, lead_days),
        moves_overdue=run.is_in(request, StateName.ON_AGREEMENT),
        fact_link=request_link,
        forecast_link=request_link,
    )

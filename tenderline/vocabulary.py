"""Constants and enums for the purchase workflow."""

from enum import IntEnum, StrEnum, auto

MILLION = 1_000_000

# Date types of a milestone row. Markers have no date type.
PLAN = 1
FORECAST = 2
FACT = 3

# Status indicators shown on a milestone.
HAS_REMARKS = 1
LATER_THAN_PLAN = 2
WITHIN_PLAN = 3

# Contract types.
SPECIAL_CONTRACT_TYPES = (20, 35, 36, 47)
EXCLUDED_CONTRACT_TYPES = (34, 41, 42, 43, 44, 45, 46)

# Procurement methods.
CONTEST = 2
SINGLE_SUPPLIER = 7
AUCTION = 14
EXCLUDED_PLACING_METHODS = (8, 9, 10, 16, 17)

# Grounds for choosing a single supplier.
OVERSIGHT_BASIS = 9
PRICE_APPROVAL_BASES = (3, 6, 9, 11, 12, 18, 22, 23, 30, 31, 32, 301)

# Budget holders with their own approval process for tender documents.
SELF_APPROVING_OWNER = 37
LONG_APPROVAL_OWNERS = (37, 257)

# Other purchase attributes.
EXECUTIVE_TYPE_GROUPS = (1, 2)
UNREVIEWED_PRICE_METHOD = 3
WORKDAY_CALENDAR = 1

# Names of monetary amounts.
PLAN_PRICE = "FinanceIMPPlan"
FORECAST_PRICE = "FinanceForecastPrice"
COST_ESTIMATE = "FinanceIMPTEOWithoutReductionFactor"
PAID = "FinancePaid"

# Entity types and the form element recorded in the log.
PURCHASE_TYPE = 27
REQUEST_TYPE = 37
STATE_BOX = 1022

# Logged fields.
STATE_FIELD = "StateId"
CLASSIFIER_FLAG = "IsKPGZChecked"
CURATOR_FLAG = "IsApprovedCurator"
MANAGEMENT_FLAG = "IsApprovedAVE"
INCLUSION_FLAG = "IsApprovedPlanPurchase"
PUBLICATION_FLAG = "IsApprovedPlan"
FLAGS = (
    CLASSIFIER_FLAG,
    CURATOR_FLAG,
    MANAGEMENT_FLAG,
    INCLUSION_FLAG,
    PUBLICATION_FLAG,
)

# Approval threads, grouped by what they approve.
SPECIFICATION_THREADS = ("ApprovalChainTZforCP",)
PRICE_THREADS = ("ApprovalChainONC",)
DOCUMENT_THREADS = ("ApprovalChainSetOfDocuments",)
EARLY_CHANGE_THREADS = ("zni24",)
LATE_CHANGE_THREADS = (
    "zni34",
    "zniExpert34Negative",
    "zniExpert34Positive",
    "zni34Otmena",
)
TENDER_CONTRACT_THREADS = ("zni45ProektGk", "zni45ProektGkDisagreements")
DIRECT_CONTRACT_THREADS = ("zniEP34",)

# Request outcomes.
WAITING = 0
APPROVED = 1
REJECTED = -1

# The category and status of a price examination with outstanding remarks.
EXAMINATION_CATEGORY = 100
REMARKS_STATUS = 643

# The execution checkpoint template, the external review tab, and the plan view.
CHECKPOINT_TEMPLATE = 50
EXTERNAL_REVIEW_TAB = 3
PLAN_VIEW = "?view=ContractCalendarPlanView"

# The state of a card whose meeting is confirmed to have taken place.
CONFIRMED_CARD_STATE = 2


class StateName(StrEnum):
    """Purchase and request state names. Several codes may map to the same name."""

    CLASSIFIER_CHECK = "StateCheckClassificatorsCodes"
    PRICE_MATCHING = "StateMatchingJIP"
    DOCUMENTS = "StatePrepareSetOfDocuments"
    BASKET = "StateBasket"
    CANCELLED = "StateCancelPurchase"
    DRAFT = "StateInitiation"
    ON_AGREEMENT = "StateOnAgreement"
    FIXING_REMARKS = "StateCheckFixRemarks"
    AGREED_WITH_COMMENTS = "StateAgreedWithComments"
    PAUSED = "StatePaused"
    FINAL_DECISION = "StateFinalDecision"
    VOTING = "StateVoteRG"
    REJECTED = "StateRejected"
    WITHDRAWN = "StateCanceled"
    AGREED = "StateAgreed"


CANCELLED_PURCHASE_STATES = (StateName.BASKET, StateName.CANCELLED)
REWORKED_REQUEST_STATES = (StateName.PAUSED, StateName.AGREED_WITH_COMMENTS)
ABANDONED_REQUEST_STATES = (StateName.WITHDRAWN, StateName.REJECTED)
CLOSED_REQUEST_STATES = (*ABANDONED_REQUEST_STATES, StateName.AGREED)


class State(IntEnum):
    """State codes as recorded in the log."""

    PREPARATION = 413
    PRICE_MATCHING = 419
    DOCUMENTS = 420
    COMPLETED = 490
    BASKET = 498
    CANCELLED = 499
    CLASSIFIER_CHECK = 709
    BACK_OFFICE = 931
    ON_AGREEMENT = 975
    FINAL_DECISION = 991
    REJECTED = 997
    WITHDRAWN = 998
    AGREED = 999
    SPECIFICATION_DRAFT = 1299
    SPECIFICATION_APPROVAL = 1301


PURCHASE_ENDINGS = (State.COMPLETED, State.BASKET, State.CANCELLED)
REQUEST_DECISIONS = (State.REJECTED, State.WITHDRAWN, State.AGREED)

# Lead time in working days for each timed purchase state.
STATE_LEAD_DAYS = {
    State.PREPARATION: 3,
    State.BACK_OFFICE: 7,
    State.SPECIFICATION_DRAFT: 5,
    State.CLASSIFIER_CHECK: 1,
    State.PRICE_MATCHING: 6,
    State.DOCUMENTS: 7,
}


class Card(IntEnum):
    """Purchase milestones, in processing order."""

    PREPARATION = 1
    BACK_OFFICE = 2
    SPECIFICATION = 3
    CLASSIFIER_CHECK = 4
    PREPARATION_MARKER = 5
    PRICE_APPROVAL = 6
    DOCUMENTS = 7
    BUDGET_GROUP = 8
    EARLY_CHANGE = 12
    MANAGEMENT = 9
    SCHEDULE_INCLUSION = 10
    LOT_EXPORT = 11
    EXECUTIVE_REVIEW = 14
    OVERSIGHT = 15
    EXAMINATION = 16
    COMMITTEE_GROUP = 17
    COMMITTEE = 18
    MAYOR = 19
    LATE_CHANGE = 20
    REVIEW_MARKER = 21
    SCHEDULE_PUBLISHED = 22
    NOTICE_PUBLISHED = 23
    PUBLICATION_MARKER = 25
    BIDS_CLOSE = 26
    FINAL_PROTOCOL = 27
    TENDER_MARKER = 28
    DRAFT_CONTRACT = 29
    CONTRACT_SIGNED = 30
    CONTRACT_MARKER = 31
    EXECUTION = 32


# An external system sets the dates of these two cards and writes them to the history.
COMMITTEE_CARDS = (Card.COMMITTEE_GROUP, Card.COMMITTEE)

# Scheduled meetings have no completion record, so their dates become actuals once they pass.
SITTING_CARDS = (Card.EXECUTIVE_REVIEW, Card.OVERSIGHT)

# Change requests run in parallel with the main workflow and do not indicate a purchase's progress.
SIDE_CARDS = (Card.EARLY_CHANGE, Card.LATE_CHANGE)

# Approvals required before a purchase becomes binding on the buyer.
APPROVAL_CARDS = (
    Card.BACK_OFFICE,
    Card.SPECIFICATION,
    Card.CLASSIFIER_CHECK,
    Card.PRICE_APPROVAL,
    Card.DOCUMENTS,
    Card.BUDGET_GROUP,
    Card.MANAGEMENT,
    Card.SCHEDULE_INCLUSION,
    Card.EXAMINATION,
    Card.MAYOR,
    Card.DRAFT_CONTRACT,
)

# Cards that are measured against a plan.
PLANNED_CARDS = (Card.NOTICE_PUBLISHED, Card.EXECUTION)

# Informational cards, which have no date.
MARKER_CARDS = (
    Card.PREPARATION_MARKER,
    Card.REVIEW_MARKER,
    Card.PUBLICATION_MARKER,
    Card.TENDER_MARKER,
    Card.CONTRACT_MARKER,
)


class Status(StrEnum):
    """The five eligibility checks a purchase can fail, and the run outcomes for one that passes them."""

    NOT_FOUND = auto()
    EXCLUDED = auto()
    CANCELLED = auto()
    NO_PRICE = auto()
    NO_START = auto()
    ELIGIBLE = auto()
    OK = auto()
    FAILED = auto()


class Error(StrEnum):
    """Why a purchase's timeline could not be fully computed."""

    NOT_FOUND = auto()
    MISSING_ANCHOR = auto()
    MISSING_FACT_EVENT = auto()
    MISSING_PLAN = auto()
    MISSING_CALENDAR_ID = auto()


class Reason(StrEnum):
    """Why a version was added to the history."""

    REFRESHED = auto()
    NOT_APPLICABLE = auto()
    EVIDENCE_GONE = auto()

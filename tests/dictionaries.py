"""A synthetic code list and working-day calendar for test tables."""

from collections.abc import Collection
from datetime import date, timedelta

from tenderline import vocabulary as v

PURCHASE_STATES = {
    413: "StatePreparation",
    419: "StateMatchingJIP",
    420: "StatePrepareSetOfDocuments",
    490: "StateCompleted",
    498: "StateBasket",
    499: "StateCancelPurchase",
    709: "StateCheckClassificatorsCodes",
    931: "StateBackOffice",
    1299: "StateSpecDraft",
    1301: "StateSpecApproval",
}
REQUEST_STATES = {
    971: "StateInitiation",
    975: "StateOnAgreement",
    976: "StateCheckFixRemarks",
    978: "StateAgreedWithComments",
    982: "StatePaused",
    991: "StateFinalDecision",
    993: "StateVoteRG",
    997: "StateRejected",
    998: "StateCanceled",
    999: "StateAgreed",
    1975: "stateonagreement ",
}
THREAD_NAMES = (
    *v.SPECIFICATION_THREADS,
    *v.PRICE_THREADS,
    *v.DOCUMENT_THREADS,
    *v.EARLY_CHANGE_THREADS,
    *v.LATE_CHANGE_THREADS,
    *v.TENDER_CONTRACT_THREADS,
    *v.DIRECT_CONTRACT_THREADS,
    "ApprovalChainLegal",
    "ZNI24  ",
)
THREADS = dict(enumerate(THREAD_NAMES, start=1))
CONFIGS = {
    1: v.PLAN_PRICE,
    2: v.FORECAST_PRICE,
    3: v.COST_ESTIMATE,
    4: v.PAID,
    5: "financeimpplan ",
}

NAMELESS_STATE = 555
DELETED_CONFIG = 6
DELETED_THREAD = 20


def make_code_rows() -> list[dict]:
    def make_row(
        list_name: str,
        code: int,
        name: str | None,
        is_deleted: bool | None = False,
        **extra,
    ):
        return {
            "list_name": list_name,
            "code": code,
            "sys_name": name,
            "is_deleted": is_deleted,
            **extra,
        }

    code_lists = {
        "state": PURCHASE_STATES | REQUEST_STATES,
        "thread": THREADS,
        "config": CONFIGS,
    }
    tabs = {card: 3 if 13 <= card <= 21 else 1 for card in range(1, 33)}
    return [
        *(
            make_row(name, *item)
            for name, codes in code_lists.items()
            for item in codes.items()
        ),
        *(
            make_row("card", card, f"Card{card}", card in (13, 24), tab_no=tab)
            for card, tab in tabs.items()
        ),
        make_row("card", 40, "ExtraReview", tab_no=3),
        make_row("state", NAMELESS_STATE, None),
        make_row("config", DELETED_CONFIG, v.PLAN_PRICE, True),
        make_row("config", 7, v.FORECAST_PRICE, None),
        make_row("thread", DELETED_THREAD, v.DOCUMENT_THREADS[0], True),
        make_row("thread", 21, "zni24", None),
        make_row("thread", 22, None),
        make_row("exam_status", 1, "Running", category=100, status_no=641),
        make_row("exam_status", 2, "Remarks", True, category=100, status_no=643),
        make_row("exam_status", 3, "Returned", category=200, status_no=643),
    ]


def make_calendar_rows(
    start_date: date, end_date: date, holidays: Collection[date] = ()
) -> list[dict]:
    """Build one calendar row per day. Monday to Friday are working days, except for `holidays`."""
    days = (
        start_date + timedelta(offset)
        for offset in range((end_date - start_date).days + 1)
    )
    return [
        {
            "calendar_date": day,
            "working_date": day if day.weekday() < 5 and day not in holidays else None,
        }
        for day in days
    ]

"""Generate synthetic tables covering the edge cases that the schemas allow.

Any non-key column may be null, amounts fall on threshold boundaries, and dates cluster around today
with outliers beyond a short calendar that has gaps. Edges include duplicates and cycles, and one hot
key accounts for about a third of each table. All accounts, codes and malformed values are fictitious.
"""

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count, pairwise
from random import Random

from tenderline.queries.defaults import DEFAULT_SETTINGS
from tenderline.sources.schemas import SCHEMAS
from tenderline.vocabulary import FLAGS, MILLION
from tests.dictionaries import (
    NAMELESS_STATE,
    PURCHASE_STATES,
    REQUEST_STATES,
    THREADS,
    make_calendar_rows,
    make_code_rows,
)

FIRST_ID = 5_000_000_000
ACCOUNTS = (
    "ORG\\chair",
    "ORG\\planner1",
    "ORG\\planner5",
    "",
    *(f"ORG\\user{n}" for n in range(12)),
)
MALFORMED_VALUES = ("", " 999", "999.0", "0413", "n/a", "Ünï 'cödé'\nline", "a>b")
THRESHOLDS = (1, 3, 10, 50, 100, 500)


def generate_messy_rows(seed: int, n_purchases: int = 900) -> dict[str, list[dict]]:
    """Generate rows for all input tables, keyed by table name."""
    return _MessyDataGenerator(seed).build(n_purchases)


class _MessyDataGenerator(Random):
    def build(self, n_purchases: int) -> dict[str, list[dict]]:
        self.rows: dict[str, list[dict]] = defaultdict(list)
        self.ids = count(FIRST_ID, 3)
        self.kinds: dict[str, list[int]] = defaultdict(list)
        self.users = [self.user(self.choice(ACCOUNTS)) for _ in range(24)]
        for year in (2020, 2021, 2021, 2021, 2021, 2022, 2022, 2022):
            self.activity("schedule", schedule_end=datetime(year, 12, 31, 23))
        for _ in range(n_purchases):
            self.purchase()
        self.tangle()
        self.heat()
        self.rows["activity_log"] += self.sample(self.rows["activity_log"], n_purchases)
        self.rows["activity_log"] += [dict(self.rows["activity_log"][0])] * 200
        self.rows["code_list"] = make_code_rows()
        days = make_calendar_rows(
            date(2020, 12, 1),
            date(2021, 11, 30),
            [date(2021, 5, 10), date(2021, 6, 14)],
        )
        self.rows["work_calendar"] = [
            day for day in days if day["calendar_date"].toordinal() % 61
        ]
        for rows in self.rows.values():
            self.shuffle(rows)
        return dict(self.rows)

    def add(self, table: str, **values) -> int:
        key_column = next(iter(SCHEMAS[table]))
        row_id = values.pop(key_column) if key_column in values else next(self.ids)
        self.rows[table].append(
            {key_column: row_id}
            | {name: self.maybe(v, 0.96) for name, v in values.items()}
        )
        return row_id

    def maybe(self, value, probability: float):
        return value if self.random() < probability else None

    def several(self, max_count: int) -> range:
        return range(self.randint(0, max_count))

    def day(self, back: int = 20, ahead: int = 12) -> date:
        is_outlier = self.random() < 0.04
        return DEFAULT_SETTINGS.today + timedelta(
            self.randint(-600, 300) if is_outlier else self.randint(-back, ahead)
        )

    def moment(self, back: int = 20, ahead: int = 12) -> datetime:
        return datetime.combine(
            self.day(back, ahead), self.choice([time.min, time(12), time.max])
        )

    def untidy(self, text) -> str:
        return self.choice([str, str, str, str.upper, str.lower])(
            str(text)
        ) + self.choice(["", "", "  "])

    def user(self, account: str) -> int:
        group_codes = [
            self.choice([42, 61, 62, 63, 7, 7, None]) for _ in self.several(3)
        ]
        is_deleted = self.random() < 0.25
        account = self.untidy(account)
        return self.add(
            "user_account",
            account=account,
            is_deleted=is_deleted,
            group_codes=group_codes,
        )

    def activity(self, kind: str, parent_id: int | None = None, **values) -> int:
        activity_id = next(self.ids)
        self.kinds[kind].append(activity_id)
        if self.random() < 0.98:
            code = self.untidy(
                f"Ac-{activity_id % 10_000 if self.random() < 0.9 else 1}"
            )
            values |= {
                "kind": self.untidy(kind),
                "code": code,
                "created_at": self.moment(),
            }
            self.add("activity", activity_id=activity_id, **values)
        if parent_id:
            self.edge(parent_id, activity_id)
        return activity_id

    def edge(self, parent_id: int, child_id: int) -> None:
        for _ in range(self.choice([1, 1, 1, 2])):
            self.add(
                "activity_relation",
                parent_id=self.maybe(parent_id, 0.99),
                child_id=child_id,
            )

    def record(self, activity_id: int, states: list[int]) -> None:
        for is_last in (False, self.random() < 0.15, True):
            state = (
                self.choice([NAMELESS_STATE, 1])
                if self.random() < 0.03
                else self.choice(states)
            )
            self.add(
                "activity_record",
                activity_id=activity_id,
                state_code=state,
                is_last=is_last,
            )

    def log(
        self, activity_id: int, states: list[int], account: str | None = None
    ) -> None:
        def sample_state() -> str:
            return (
                self.choice(MALFORMED_VALUES)
                if self.random() < 0.05
                else self.untidy(self.choice(states))
            )

        change = self.choice(
            [
                *[("StateId", sample_state(), sample_state())] * 6,
                *[
                    (
                        self.choice(FLAGS),
                        "0",
                        self.untidy(self.choice(["1", "true", "true", "0"])),
                    )
                ]
                * 5,
                ("StateId", "991", "999"),
                (
                    self.choice(["Comment", "", "  "]),
                    sample_state(),
                    self.choice(MALFORMED_VALUES),
                ),
            ]
        )
        self.add(
            "activity_log",
            activity_id=activity_id,
            activity_type=self.choice([27, 37]),
            element_code=self.choice([1022, 1022, 1022, 5]),
            field_name=self.untidy(change[0]),
            old_value=change[1],
            new_value=change[2],
            account=self.untidy(account or self.choice(ACCOUNTS)),
            logged_at=self.moment(back=self.choice([10, 150])),
        )

    def money(self, activity_id: int, config_code: int) -> None:
        amount = self.choice(THRESHOLDS) * MILLION + self.choice(
            [0, 0, Decimal("1e-8"), Decimal("-1e-8")]
        )
        signed_amount = Decimal(-amount if self.random() < 0.03 else amount)
        change = {
            "money_value": signed_amount,
            "changed_at": self.moment(back=4, ahead=1),
        }
        self.add(
            "financial_value",
            activity_id=activity_id,
            config_code=config_code,
            **change,
        )

    def review(self, request_id: int) -> None:
        self.add(
            "request_reviewer",
            request_id=request_id,
            user_id=self.choice([*self.users, 1]),
            step_no=self.randint(1, 3),
            verdict=self.choice([0, 0, 0, 0, 1, 2, -1, -2]),
            deadline_at=self.maybe(self.moment(), 0.7),
            approved_at=self.maybe(self.moment(), 0.5),
            is_deleted=self.random() < 0.2,
        )

    def request(self, purchase_id: int) -> None:
        request_id = self.activity(
            "request",
            purchase_id,
            thread_code=self.choice([*THREADS, 1, 2, 2, 3, 3, 3, 20, 21, 22, 99]),
            card_version=self.randint(0, 2),
            vote_deadlines=[self.maybe(self.moment(), 0.8) for _ in self.several(2)],
        )
        self.record(request_id, [*REQUEST_STATES, 971, 991, 999, 999])
        for _ in self.several(5):
            self.log(request_id, [971, 975, 975, 997, 998, 999, 999])
        for _ in self.several(6):
            self.review(request_id)

    def stage(self, parent_id: int, nesting: float = 0.5) -> int:
        stage_id = self.activity("stage", parent_id)
        self.money(stage_id, self.choice([4, 4, 1]))
        for _ in self.several(2):
            self.checkpoint(stage_id)
        if self.random() < nesting:
            self.stage(stage_id)
        return stage_id

    def checkpoint(self, parent_id: int) -> None:
        dates = {"plan_date": self.day(), "fact_date": self.maybe(self.day(), 0.7)}
        self.activity(
            "checkpoint",
            parent_id,
            template_code=self.choice([50, 50, 50, 51]),
            **dates,
        )

    def lot(self, entity_id: int) -> None:
        def generate_examination() -> dict | None:
            fields = {
                "examination_id": self.randint(1, 3),
                "status_code": self.randint(1, 4),
                "expected_end": self.moment(back=1, ahead=0),
                "conclusion_times": [
                    self.maybe(self.moment(), 0.5) for _ in self.several(1)
                ],
            }
            return self.maybe(
                {name: self.maybe(value, 0.8) for name, value in fields.items()}, 0.9
            )

        self.add(
            "lot_export",
            lot_entity_id=entity_id,
            created_at=self.moment(),
            tender={
                "tender_id": entity_id,
                "request_end": self.maybe(self.moment(), 0.4),
            },
            examinations=[generate_examination() for _ in self.several(3)],
        )

    def version(self, purchase_id: int, card_id: int, date_type: int | None) -> None:
        self.add(
            "forecast_history",
            purchase_id=purchase_id,
            card_id=card_id,
            date_type=date_type,
            version_no=self.randint(1, 3),
            estimated_date=self.choice(
                [date(2021, 5, 24), date(2021, 5, 24), self.day()]
            ),
            card_url=self.maybe("https://forms.example/Ac-1", 0.05),
            indication=self.choice([2, 2, 3]) if card_id in (23, 32) else None,
            deviation_days=self.maybe(1, 0.1),
            created_at=self.moment(back=self.choice([3, 80, 500]), ahead=0),
        )

    def purchase(self) -> None:
        purchase_id = self.activity("purchase", self.choice(self.kinds["schedule"]))
        entity_id = self.choice(
            [
                purchase_id,
                purchase_id,
                purchase_id,
                None,
                self.choice(self.kinds["purchase"]),
            ]
        )
        if self.random() < 0.98:
            self.add(
                "purchase",
                purchase_id=purchase_id,
                lot_entity_id=(
                    self.kinds["purchase"][0] if self.random() < 0.1 else entity_id
                ),
                **self.attributes(),
            )
        self.record(purchase_id, [*PURCHASE_STATES, *[413, 419, 420, 709, 931] * 3])
        for config_code in (self.choice([1, 1, 2, 5]), *self.sample(range(1, 9), 2)):
            if self.random() < 0.9:
                self.money(purchase_id, config_code)
        for _ in self.several(14):
            self.log(purchase_id, [*PURCHASE_STATES, 1299, 1299, 413, 709, 419, 420])
        for _ in self.several(5):
            self.request(purchase_id)
        for _ in self.several(1):
            self.stage(purchase_id)
        for _ in range(self.choice([0, 0, 1, 2])):
            self.lot(purchase_id)
        for card_id in [
            17,
            18,
            *self.sample([*range(1, 34), 40], self.choice([0, 2, 12, 30])),
        ]:
            for _ in self.several(3):
                self.version(
                    purchase_id, card_id, self.choice([2, 2, 2, 2, 3, 3, 1, 9])
                )

    def attributes(self) -> dict:
        return {
            "contract_type": self.choice([1] * 12 + [20, 35, 36, 47] * 2 + [34]),
            "type_group": self.randint(1, 4),
            "placing_method": self.choice([2, 14, 7] * 6 + [5, 5, 16]),
            "determination_method": self.randint(1, 4),
            "supplier_basis": self.choice([9, 9, 301, 1]),
            "owner_code": self.choice([12, 12, 37, 257, 58]),
            "back_office": self.randint(1, 2),
            "duration_days": self.choice([0, -3, 1, 10, 30, 3650]),
            "calendar_code": self.choice([1, 1, 2, 2, None]),
            "is_approved_plan": self.random() < 0.15,
            "is_approved_ave": self.random() < 0.3,
            "is_approved_curator": self.random() < 0.3,
            "is_approved_plan_purchase": self.random() < 0.6,
            "limit_date": self.day(),
            "publishing_date": self.maybe(self.day(back=300), 0.4),
            "final_protocol_date": self.maybe(self.day(), 0.3),
            "finish_date": self.maybe(self.day(), 0.3),
            "execution_date": self.day(),
            "contract_end_date": self.maybe(self.day(), 0.3),
        }

    def tangle(self) -> None:
        """Add long chains, cycles, self-loops and children with several parents."""
        purchase_ids = self.kinds["purchase"]
        stage_ids = self.kinds["stage"]
        for parent_id, child_id in pairwise(self.sample(purchase_ids, 70)):
            self.edge(parent_id, child_id)
        chain = [purchase_ids[3]]
        for _ in range(25):
            chain.append(self.stage(chain[-1], nesting=0))
        self.edge(chain[-1], chain[2])
        for _ in range(25):
            self_loop_id = self.choice(stage_ids)
            self.edge(self_loop_id, self_loop_id)
            self.edge(self.choice(stage_ids), self.choice(stage_ids))
            self.edge(self.choice(stage_ids), self.choice(self.kinds["checkpoint"]))
            self.edge(
                self.choice(purchase_ids),
                self.choice(stage_ids + self.kinds["checkpoint"]),
            )
            self.edge(self.choice(purchase_ids), self.choice(self.kinds["request"]))
            self.edge(self.choice(self.kinds["schedule"]), self.choice(purchase_ids))

    def heat(self) -> None:
        """Introduce data skew by adding many rows for a few hot keys."""
        hot_purchase_id, hot_request_id, hot_stage_id = (
            self.kinds[kind][1] for kind in ("purchase", "request", "stage")
        )
        for _ in range(len(self.rows["activity_log"]) // 2):
            self.log(hot_purchase_id, [413, 413, 419, 420], account=ACCOUNTS[5])
        for _ in range(len(self.rows["forecast_history"]) // 2):
            self.version(hot_purchase_id, 23, 2)
        for _ in range(len(self.rows["request_reviewer"]) // 2):
            self.review(hot_request_id)
        for parent_id in self.sample(self.kinds["purchase"], 150):
            self.request(hot_purchase_id)
            self.checkpoint(hot_stage_id)
            self.log(hot_request_id, [975, 998, 999])
            self.edge(parent_id, hot_request_id)
        for parent_id in self.sample(self.kinds["purchase"], 50):
            self.edge(parent_id, hot_stage_id)

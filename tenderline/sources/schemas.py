"""Input table schemas. The first column of each table is its key."""

from collections.abc import Mapping

TIMESTAMP = "timestamp_ntz"

EXAMINATION = (
    "struct<examination_id:bigint,status_code:int,"
    f"expected_end:{TIMESTAMP},conclusion_times:array<{TIMESTAMP}>>"
)

SCHEMAS: dict[str, dict[str, str]] = {
    "activity": {
        "activity_id": "bigint",
        "kind": "string",
        "code": "string",
        "card_version": "int",
        "created_at": TIMESTAMP,
        "schedule_end": TIMESTAMP,
        "thread_code": "int",
        "vote_deadlines": f"array<{TIMESTAMP}>",
        "template_code": "int",
        "plan_date": "date",
        "fact_date": "date",
    },
    "purchase": {
        "purchase_id": "bigint",
        "lot_entity_id": "bigint",
        "contract_type": "int",
        "type_group": "int",
        "placing_method": "int",
        "determination_method": "int",
        "supplier_basis": "int",
        "owner_code": "int",
        "back_office": "int",
        "duration_days": "int",
        "calendar_code": "int",
        "is_approved_plan": "boolean",
        "is_approved_ave": "boolean",
        "is_approved_curator": "boolean",
        "is_approved_plan_purchase": "boolean",
        "limit_date": "date",
        "publishing_date": "date",
        "final_protocol_date": "date",
        "finish_date": "date",
        "execution_date": "date",
        "contract_end_date": "date",
    },
    "activity_relation": {"parent_id": "bigint", "child_id": "bigint"},
    "activity_record": {
        "record_id": "bigint",
        "activity_id": "bigint",
        "state_code": "int",
        "is_last": "boolean",
    },
    "activity_log": {
        "log_id": "bigint",
        "activity_id": "bigint",
        "activity_type": "int",
        "element_code": "int",
        "field_name": "string",
        "old_value": "string",
        "new_value": "string",
        "account": "string",
        "logged_at": TIMESTAMP,
    },
    "financial_value": {
        "value_id": "bigint",
        "activity_id": "bigint",
        "config_code": "int",
        "money_value": "decimal(32,8)",
        "changed_at": TIMESTAMP,
    },
    "request_reviewer": {
        "review_id": "bigint",
        "request_id": "bigint",
        "user_id": "bigint",
        "step_no": "int",
        "verdict": "int",
        "deadline_at": TIMESTAMP,
        "approved_at": TIMESTAMP,
        "is_deleted": "boolean",
    },
    "lot_export": {
        "lot_id": "bigint",
        "lot_entity_id": "bigint",
        "created_at": TIMESTAMP,
        "tender": f"struct<tender_id:bigint,request_end:{TIMESTAMP}>",
        "examinations": f"array<{EXAMINATION}>",
    },
    "forecast_history": {
        "history_id": "bigint",
        "purchase_id": "bigint",
        "card_id": "int",
        "date_type": "int",
        "version_no": "int",
        "estimated_date": "date",
        "card_url": "string",
        "indication": "int",
        "deviation_days": "int",
        "created_at": TIMESTAMP,
    },
    "user_account": {
        "user_id": "bigint",
        "account": "string",
        "is_deleted": "boolean",
        "group_codes": "array<int>",
    },
    "work_calendar": {"calendar_date": "date", "working_date": "date"},
    "code_list": {
        "list_name": "string",
        "code": "int",
        "sys_name": "string",
        "is_deleted": "boolean",
        "tab_no": "int",
        "category": "int",
        "status_no": "int",
    },
}

# Optional tables that a run uses only when they are supplied.
OPTIONAL_SCHEMAS: dict[str, dict[str, str]] = {
    "card_state": {"purchase_id": "bigint", "card_id": "int", "state_id": "int"},
}


def get_source_database(table: str) -> str:
    """Return the table's source database: 'catalog' (the lot catalog) or 'main'."""
    return "catalog" if table == "lot_export" else "main"


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format column names and types as a Spark DDL schema string."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())

"""Account schema: column names, data types and the renames applied during cleaning."""

from riskflow.sql_text import to_ddl

ID_COL = "id"
LIMIT_COL = "limit_bal"
LABEL_COL = "default_payment_next_month"

# Monthly columns, most recent month (September) first. There is no ``pay_1`` status column.
STATUS_COLUMNS = ("pay_0", "pay_2", "pay_3", "pay_4", "pay_5", "pay_6")
BILL_COLUMNS = tuple(f"bill_amt{month}" for month in range(1, 7))
PAYMENT_COLUMNS = tuple(f"pay_amt{month}" for month in range(1, 7))
NEWEST_STATUS = STATUS_COLUMNS[0]
NEWEST_BILL = BILL_COLUMNS[0]
NEWEST_PAYMENT = PAYMENT_COLUMNS[0]

FEATURE_COLUMNS = (
    LIMIT_COL,
    "sex",
    "education",
    "marriage",
    "age",
    *STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
)
ACCOUNT_COLUMNS = (ID_COL, *FEATURE_COLUMNS, LABEL_COL)
ACCOUNT_TYPES = {
    name: "bigint" if name == ID_COL else "int" for name in ACCOUNT_COLUMNS
}
ACCOUNT_SCHEMA = to_ddl(ACCOUNT_TYPES)
ACCOUNT_TEXT_SCHEMA = to_ddl(dict.fromkeys(ACCOUNT_COLUMNS, "string"))

# Columns renamed for readability in the cleaned tables.
CLEAN_COLUMN_NAMES = {
    "limit_bal": "credit_limit",
    "pay_0": "pay_status_sept",
    "pay_2": "pay_status_aug",
    "pay_3": "pay_status_july",
    "default_payment_next_month": "default_next_month",
}

CATEGORY_COL = "credit_limit_category"

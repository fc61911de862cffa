"""Banking source table schemas: column names, types, length limits, allowed values and defaults."""

from ledgerwake.schema import NOW, Field, Kind, SourceTable

TOPIC_PREFIX = "banking.public"

# Allowed values for the source database's four enum columns.
ACCOUNT_TYPES = ("CHECKING", "SAVINGS", "CREDIT")
ACCOUNT_STATUSES = ("ACTIVE", "CLOSED", "FROZEN")
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER", "PAYMENT")
TRANSACTION_STATUSES = ("COMPLETED", "PENDING", "FAILED")

CUSTOMERS = SourceTable(
    "customers",
    TOPIC_PREFIX,
    (
        Field("customer_id", Kind.ID, required=True),
        Field("first_name", Kind.TEXT, 50, required=True),
        Field("last_name", Kind.TEXT, 50, required=True),
        Field("email", Kind.TEXT, 120, required=True, unique=True),
        Field("phone", Kind.TEXT, 20),
        Field("date_of_birth", Kind.DATE, staged=False),
        Field("address", Kind.TEXT, 200, staged=False),
        Field("city", Kind.TEXT, 80),
        Field("state", Kind.TEXT, 80),
        Field("country", Kind.TEXT, 80),
        Field("created_at", Kind.TIME, required=True, default=NOW, staged=False),
        Field("updated_at", Kind.TIME, required=True, default=NOW, staged=False),
    ),
)

ACCOUNTS = SourceTable(
    "accounts",
    TOPIC_PREFIX,
    (
        Field("account_id", Kind.ID, required=True),
        Field("customer_id", Kind.ID, required=True, parent=CUSTOMERS),
        Field("account_type", Kind.TEXT, 20, required=True, allowed=ACCOUNT_TYPES),
        Field(
            "account_status",
            Kind.TEXT,
            20,
            required=True,
            allowed=ACCOUNT_STATUSES,
            default="ACTIVE",
        ),
        Field("balance", Kind.MONEY, required=True, default="0"),
        Field("currency", Kind.TEXT, 3, required=True, default="USD"),
        Field("opened_at", Kind.TIME, required=True, default=NOW, staged=False),
        Field("updated_at", Kind.TIME, required=True, default=NOW, staged=False),
    ),
)

TRANSACTIONS = SourceTable(
    "transactions",
    TOPIC_PREFIX,
    (
        Field("transaction_id", Kind.ID, required=True),
        Field("account_id", Kind.ID, required=True, parent=ACCOUNTS),
        Field(
            "transaction_type", Kind.TEXT, 20, required=True, allowed=TRANSACTION_TYPES
        ),
        Field("amount", Kind.MONEY, required=True),
        Field("merchant", Kind.TEXT, 120),
        Field(
            "status",
            Kind.TEXT,
            20,
            required=True,
            allowed=TRANSACTION_STATUSES,
            default="COMPLETED",
        ),
        Field("transaction_ts", Kind.TIME, required=True, default=NOW),
    ),
)

# In foreign key dependency order: parent tables first.
TABLES = (CUSTOMERS, ACCOUNTS, TRANSACTIONS)
TABLE_NAMES = tuple(table.name for table in TABLES)
TOPICS = tuple(table.topic for table in TABLES)

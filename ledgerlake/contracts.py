"""Table contracts: the declared shape of every entity the lake accepts.

A contract names an entity's columns and their types, its one-column key,
the columns that must be filled, and its business rules. Every stage of the
lake (file gate, casting, row validation, Gold publishing, profiling) is
driven by these declarations, so adding an entity means adding a contract,
not editing jobs.

A rule is a boolean expression over the *typed* columns that is TRUE when a
row breaks it. A rule that evaluates to NULL (for example a NULL balance)
does not fail: callers wrap rules in ``coalesce(rule, false)``.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

STRING = "string"
DATE = "date"
TIMESTAMP = "timestamp"
INT = "int"
DOUBLE = "double"

TYPED_KINDS = (DATE, TIMESTAMP, INT, DOUBLE)

# Columns every Bronze table carries besides the contract columns.
LINEAGE_COLUMNS = ("source_file", "file_time")


@dataclass(frozen=True)
class Rule:
    """A named business rule; ``broken()`` is TRUE for rows that violate it."""

    name: str
    broken: Callable[[], Column]


@dataclass(frozen=True)
class Contract:
    entity: str
    columns: tuple[tuple[str, str], ...]
    key: str
    required: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    measure: str | None = None
    gold_table: str = ""
    # Gold clean-up: columns trimmed of spaces, and columns trimmed and upper-cased.
    gold_trim: tuple[str, ...] = ()
    gold_upper: tuple[str, ...] = ()
    gold_lower: tuple[str, ...] = ()
    foreign_keys: tuple[tuple[str, str], ...] = field(default=())

    @property
    def names(self) -> list[str]:
        return [c for c, _ in self.columns]

    def kind(self, column: str) -> str:
        return dict(self.columns)[column]

    @property
    def typed_columns(self) -> list[str]:
        return [c for c, k in self.columns if k in TYPED_KINDS]


def _not_in(column: str, allowed: tuple[str, ...]) -> Callable[[], Column]:
    return lambda: ~F.col(column).isin(*allowed)


def _below_zero(column: str) -> Callable[[], Column]:
    return lambda: F.col(column) < F.lit(0)


# Allowed status codes, compared exactly (case and padding matter).
ACCOUNT_STATUSES = ("ACTIVE", "INACTIVE", "CLOSED")
PRODUCT_STATUSES = ("ACTIVE", "INACTIVE")
TRANSACTION_STATUSES = ("COMPLETED", "PENDING", "FAILED")

CUSTOMER = Contract(
    entity="customer",
    columns=(
        ("customer_id", STRING),
        ("customer_name", STRING),
        ("email", STRING),
        ("phone", STRING),
        ("city", STRING),
        ("state", STRING),
        ("country", STRING),
        ("created_date", DATE),
        ("updated_at", TIMESTAMP),
    ),
    key="customer_id",
    required=("customer_id", "customer_name", "email"),
    rules=(),
    measure=None,
    gold_table="dim_customer",
    gold_trim=("customer_name",),
    gold_lower=("email",),
)

ACCOUNT = Contract(
    entity="account",
    columns=(
        ("account_id", STRING),
        ("customer_id", STRING),
        ("account_type", STRING),
        ("account_status", STRING),
        ("opening_date", DATE),
        ("balance", DOUBLE),
        ("currency", STRING),
        ("updated_at", TIMESTAMP),
    ),
    key="account_id",
    required=("account_id", "customer_id", "account_type"),
    rules=(
        Rule("negative_balance", _below_zero("balance")),
        Rule("bad_status", _not_in("account_status", ACCOUNT_STATUSES)),
    ),
    measure="balance",
    gold_table="dim_account",
    gold_trim=("account_id", "customer_id"),
    gold_upper=("account_type", "account_status", "currency"),
    foreign_keys=(("customer_id", "customer"),),
)

PRODUCT = Contract(
    entity="product",
    columns=(
        ("product_id", STRING),
        ("product_name", STRING),
        ("product_type", STRING),
        ("risk_category", STRING),
        ("interest_rate", DOUBLE),
        ("status", STRING),
        ("created_date", DATE),
    ),
    key="product_id",
    required=("product_id", "product_name", "product_type"),
    rules=(
        Rule("negative_rate", _below_zero("interest_rate")),
        Rule("bad_status", _not_in("status", PRODUCT_STATUSES)),
    ),
    measure="interest_rate",
    gold_table="dim_product",
    gold_trim=("product_id", "product_name"),
    gold_upper=("product_type", "risk_category", "status"),
)

TRANSACTION = Contract(
    entity="transaction",
    columns=(
        ("transaction_id", STRING),
        ("customer_id", STRING),
        ("account_id", STRING),
        ("product_id", STRING),
        ("transaction_date", DATE),
        ("transaction_type", STRING),
        ("quantity", INT),
        ("price", DOUBLE),
        ("amount", DOUBLE),
        ("currency", STRING),
        ("status", STRING),
        ("updated_at", TIMESTAMP),
    ),
    key="transaction_id",
    required=("transaction_id", "customer_id", "account_id", "product_id", "transaction_date", "amount"),
    rules=(
        Rule("bad_quantity", lambda: F.col("quantity") <= F.lit(0)),
        Rule("negative_price", _below_zero("price")),
        Rule("negative_amount", _below_zero("amount")),
        Rule("bad_status", _not_in("status", TRANSACTION_STATUSES)),
    ),
    measure="amount",
    gold_table="fact_transaction",
    gold_trim=("transaction_id", "customer_id", "account_id", "product_id"),
    gold_upper=("transaction_type", "currency", "status"),
    foreign_keys=(("customer_id", "customer"), ("account_id", "account"), ("product_id", "product")),
)

PORTFOLIO = Contract(
    entity="portfolio",
    columns=(
        ("portfolio_id", STRING),
        ("customer_id", STRING),
        ("account_id", STRING),
        ("portfolio_name", STRING),
        ("portfolio_type", STRING),
        ("total_value", DOUBLE),
        ("currency", STRING),
        ("valuation_date", DATE),
        ("updated_at", TIMESTAMP),
    ),
    key="portfolio_id",
    required=("portfolio_id", "customer_id", "account_id", "valuation_date"),
    rules=(Rule("negative_value", _below_zero("total_value")),),
    measure="total_value",
    gold_table="dim_portfolio",
    gold_trim=("portfolio_id", "customer_id", "account_id", "portfolio_name"),
    gold_upper=("portfolio_type", "currency"),
    foreign_keys=(("customer_id", "customer"), ("account_id", "account")),
)

# Processing order of a full run: parents before the rows that point at them.
ENTITIES: tuple[Contract, ...] = (CUSTOMER, ACCOUNT, PRODUCT, TRANSACTION, PORTFOLIO)
BY_NAME: dict[str, Contract] = {c.entity: c for c in ENTITIES}


def contract(entity: str) -> Contract:
    try:
        return BY_NAME[entity]
    except KeyError:
        raise KeyError(f"no contract for entity {entity!r}; known: {sorted(BY_NAME)}") from None

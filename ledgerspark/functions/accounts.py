"""Column expressions for account numbers, account types and currency codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, regexp_extract, substring, when

# Account types are the Cyrillic capitals U+0410 and U+041F; their Latin look-alikes are unknown types.
ASSET = "А"
LIABILITY = "П"
# The rouble's legacy and current numeric currency codes.
ROUBLE_CODES = ("810", "643")
LEDGER_ACCOUNT_LENGTH = 5


def ledger_account(account_number: Column | str) -> Column:
    """Extract the chart of accounts code from an account number, as a string."""
    return substring(account_number, 1, LEDGER_ACCOUNT_LENGTH)


def parse_ledger_account_key(ledger_account_column: str) -> Column:
    """Parse a ledger account code into its integer chart of accounts key, or null if it contains non-digits."""
    return regexp_extract(ledger_account_column, r"\A[0-9]+\z", 0).try_cast("int")


def is_rouble(currency_code: str = "currency_code") -> Column:
    return col(currency_code).isin(*ROUBLE_CODES)


def has_known_type(char_type: str = "char_type") -> Column:
    return col(char_type).isin(ASSET, LIABILITY)


def signed_movement(net_debit: Column, char_type: str = "char_type") -> Column:
    """Return the balance change: debits minus credits for assets, negated for liabilities, and null for other types."""
    return when(col(char_type) == ASSET, net_debit).when(
        col(char_type) == LIABILITY, -net_debit
    )

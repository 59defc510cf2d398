"""Normalization of email addresses and currency codes."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_email(email: str) -> Column:
    """Trim and lowercase an email address for use as the customer key. Empty means unknown."""
    return F.lower(F.trim(email))


def normalize_currency_code(currency: str) -> Column:
    """Trim a currency code and uppercase its ASCII letters.

    Non-ASCII letters are left unchanged because ``upper`` could map them to an unintended code.
    """
    return F.translate(F.trim(currency), ascii_lowercase, ascii_uppercase)

"""Exact money arithmetic on decimal(38,18).

Amounts are never converted to floating point.  Differences are always written
as ``a - b`` (never ``-(b - a)``): unary minus on a decimal rounds to 34
significant digits.  Build plans that subtract inside
:func:`ledgerline.session.exact_decimals`.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from ledgerline.schemas import MONEY



def zero() -> Column:
    """Zero as money."""
    return F.lit(0).cast(MONEY)

# A decimal number as text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def signed_balance(debits: Column, credits: Column, normal_balance: Column) -> Column:
    """Debits minus credits on a debit-normal code, otherwise credits minus debits."""
    return (F.when(normal_balance == "debit", debits - credits)
            .otherwise(credits - debits).cast(MONEY))


def leg_is_one_sided(debit: Column, credit: Column) -> Column:
    """Exactly one side is positive and the other is zero."""
    return F.coalesce(((debit > 0) & (credit == 0)) | ((debit == 0) & (credit > 0)), F.lit(False))


def decimal_places(text: Column) -> Column:
    """Decimals a decimal-number text needs after its exponent is applied,
    ignoring trailing zeros (``'1.50'`` needs 1, ``'1E-19'`` 19, ``'10E-19'`` 18)."""
    t = F.trim(text)
    mantissa = F.regexp_extract(t, r"^[+-]?(\d*\.?\d*)", 1)
    fraction = F.regexp_extract(mantissa, r"\.(\d*)$", 1)
    digits = F.regexp_replace(mantissa, r"\.", "")
    significant = F.regexp_replace(digits, "0+$", "")
    exponent = F.coalesce(F.regexp_extract(t, r"[eE]([+-]?\d+)$", 1).try_cast("int"), F.lit(0))
    places = F.length(fraction) - exponent - (F.length(digits) - F.length(significant))
    return F.when(significant == "", 0).otherwise(F.greatest(places, F.lit(0)))


def parse_money(text: Column, rounded: bool = False) -> tuple[Column, Column]:
    """Read decimal text at 18 decimals.

    Returns ``(amount, well_formed)``: ``well_formed`` is true when the text
    reads as a decimal number (exponent form included) that fits decimal(38,18)
    and needs no more than 18 decimals.  With ``rounded``, further decimals are
    rounded instead.  ``amount`` is null where the text is not well formed.
    """
    cast = text.try_cast(MONEY)
    exact = F.lit(True) if rounded else decimal_places(text) <= 18
    ok = F.coalesce(text.rlike(DECIMAL_TEXT) & exact & cast.isNotNull(), F.lit(False))
    return F.when(ok, cast), ok

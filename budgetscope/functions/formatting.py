"""Number formatting of report tables.

Numbers are written from their exact binary value, rounding half to even,
with a '.' decimal point, no thousands separator and a minus sign on
negative values (also when they round to zero).  SQL ``format_number`` with
a pattern does exactly that; ``round`` and ``format_string`` round from the
shortest decimal form instead and would turn a stored 2.67499... into 2.68.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _pattern(digits: int) -> str:
    return "0" if digits == 0 else "0." + "0" * digits


def format_fixed(x: Column, digits: int) -> Column:
    """Text with exactly ``digits`` decimals; null stays null."""
    return F.when(x.isNotNull(), F.call_function("format_number", x, F.lit(_pattern(digits))))


def round_half_even_binary(x: Column, digits: int) -> Column:
    """x rounded to ``digits`` decimals from its exact binary value."""
    return format_fixed(x, digits).cast("double")


def format_percent(x: Column, digits: int = 2) -> Column:
    """A value already scaled to 0-100 as text with a '%' sign."""
    return F.concat(format_fixed(x, digits), F.lit("%"))


def format_amount(x: Column, digits: int = 2, prefix: str = "") -> Column:
    """An amount as text, optionally after a currency prefix such as 'R$'."""
    text = format_fixed(x, digits)
    return F.concat(F.lit(prefix), text) if prefix else text


def parse_percent(text: Column) -> Column:
    """'53.32%' back to 53.32."""
    return F.replace(text, F.lit("%"), F.lit("")).cast("double")


def offset_label(offset: Column, base_label: str = "P35") -> Column:
    """'P35' for a zero offset, else the sign and truncated whole percent ('+10%')."""
    whole = (offset * F.lit(100.0)).cast("int")
    signed = F.when(offset > 0, F.concat(F.lit("+"), whole.cast("string"))) \
        .otherwise(whole.cast("string"))
    return F.when(offset == 0, F.lit(base_label)).otherwise(F.concat(signed, F.lit("%")))

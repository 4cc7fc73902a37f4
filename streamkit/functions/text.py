"""String expressions shared by every line parser.

All helpers return JVM-side Column expressions, so they stay inside whole-stage
codegen and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters a Java-style trim removes: every code point up to and including U+0020.
TRIM_CHARS = "".join(chr(c) for c in range(0x21))

# Number grammar of Java's Double.parseDouble, applied to an already trimmed string:
# decimal or scientific notation with an optional sign and an optional d/D/f/F suffix,
# hexadecimal floating notation (binary exponent required), or exactly NaN / Infinity.
_DECIMAL = r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
_HEXADECIMAL = r"0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
DOUBLE_PATTERN = rf"^[+-]?(?:NaN|Infinity|(?:{_DECIMAL}|{_HEXADECIMAL})[fFdD]?)\z"

# Integer text with an optional sign and ASCII digits only.
SIGNED_INT_PATTERN = r"^[+-]?[0-9]+\z"
# Integer text with an optional minus sign only (no plus, no white space).
MINUS_INT_PATTERN = r"^-?[0-9]+\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip every character up to U+0020 from both ends (Java ``String.trim``)."""
    return F.btrim(col_of(c), F.lit(TRIM_CHARS))


def split_fields(c: str | Column, sep: str) -> Column:
    """Split at every ``sep`` and drop trailing empty fields (Java ``String.split``).

    ``""`` gives ``[""]`` and a value made only of separators gives ``[]``.
    ``sep`` is a single literal character.
    """
    value = col_of(c)
    pattern = "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep
    stripped = F.rtrim(value, F.lit(sep))
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, pattern, -1))
    )


def split_all(c: str | Column, sep: str) -> Column:
    """Split at every ``sep`` keeping every field, trailing empty ones included."""
    pattern = "\\" + sep if sep in r".$|()[]{}^?*+\\" else sep
    return F.split(col_of(c), pattern, -1)


def is_double(c: str | Column) -> Column:
    """True when the (already trimmed) text is a Java double literal."""
    return F.coalesce(col_of(c).rlike(DOUBLE_PATTERN), F.lit(False))


def to_double(c: str | Column) -> Column:
    """The double value of text accepted by :func:`is_double`, else null."""
    x = col_of(c)
    return F.when(is_double(x), x.try_cast("double"))


def is_int(c: str | Column, bits: int = 32, plus_sign: bool = True) -> Column:
    """True when the text is a decimal integer that fits ``bits`` (32 or 64)."""
    x = col_of(c)
    target = "int" if bits == 32 else "bigint"
    pattern = SIGNED_INT_PATTERN if plus_sign else MINUS_INT_PATTERN
    return F.coalesce(x.rlike(pattern) & x.try_cast(target).isNotNull(), F.lit(False))


def to_int(c: str | Column, bits: int = 32, plus_sign: bool = True) -> Column:
    """The integer value of text accepted by :func:`is_int`, else null (also on overflow)."""
    x = col_of(c)
    target = "int" if bits == 32 else "bigint"
    pattern = SIGNED_INT_PATTERN if plus_sign else MINUS_INT_PATTERN
    return F.when(x.rlike(pattern), x.try_cast(target))


def normalize(c: str | Column) -> Column:
    """Trim (Java rules) and lower-case."""
    return F.lower(trim_ws(c))


def ieee_divide(num: str | Column, den: str | Column) -> Column:
    """``num / den`` with IEEE results for a zero divisor (±Infinity or NaN).

    Spark turns a zero divisor into null or an error; this keeps the IEEE value:
    positive over zero is Infinity, negative over zero -Infinity, zero over zero NaN.
    """
    n, d = col_of(num), col_of(den)
    return F.when(d == 0, n * F.lit(float("inf"))).otherwise(n / d)

"""Number reading and printing rules of the dump format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A rating field reads as a number when it is a plain decimal ('4', '4.0',
# '-1', '.5') or the not-a-number marker 'NaN'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
NAN_TEXT = "NaN"

# Nine significant digits tell every 32-bit float apart.
SIGNIFICANT_DIGITS = 9


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def reads_as_number(c: str | Column) -> Column:
    """True for a plain decimal or the text `NaN`."""
    col = _col(c)
    return col.rlike(DECIMAL_PATTERN) | (col == F.lit(NAN_TEXT))


def parse_rating(c: str | Column, what: str = "rating") -> Column:
    """Text to double; ``NaN`` gives NaN and anything else that is not a number fails the job."""
    col = _col(c)
    return (
        F.when(col == F.lit(NAN_TEXT), F.lit(float("nan")))
        .when(col.rlike(DECIMAL_PATTERN), col.cast("double"))
        .otherwise(F.raise_error(F.concat(F.lit(f"not a number in {what}: "), col)))
    )


def render_float32(c: str | Column) -> Column:
    """Print a value as its nearest 32-bit float in shortest round-trip form.

    The result has at least one digit after the point and no exponent:
    5 -> '5.0', 13/3 -> '4.3333335', NaN -> 'NaN'.  For p = 1, 2, ... 9
    significant digits the value is printed in scientific notation (correctly
    rounded) and the first text that reads back as the same 32-bit float wins;
    its digits are then written out in positional notation.
    """
    f32 = _col(c).cast("float")
    exact = f32.cast("double")
    candidates = [
        F.when(
            F.format_string(f"%.{p}e", exact).cast("float") == f32,
            F.format_string(f"%.{p}e", exact),
        )
        for p in range(0, SIGNIFICANT_DIGITS)
    ]
    sci = F.coalesce(*candidates)
    pattern = r"^(-?)([0-9])(?:\.([0-9]+))?e([+-][0-9]+)$"
    sign = F.regexp_extract(sci, pattern, 1)
    digits = F.concat(F.regexp_extract(sci, pattern, 2), F.regexp_extract(sci, pattern, 3))
    exp = F.regexp_extract(sci, pattern, 4).cast("int")
    n = F.length(digits)
    int_len = exp + 1
    positional = (
        F.when(exp < 0, F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
        .when(n <= int_len, F.concat(F.rpad(digits, int_len, "0"), F.lit(".0")))
        .otherwise(F.concat(digits.substr(F.lit(1), int_len), F.lit("."), digits.substr(int_len + 1, n)))
    )
    return (
        F.when(f32.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(f32), F.lit(NAN_TEXT))
        .when(F.abs(f32) == F.lit(float("inf")), F.when(f32 > 0, F.lit("Infinity")).otherwise(F.lit("-Infinity")))
        .otherwise(F.concat(sign, positional))
    )

"""Number-to-text rendering in the layout of Java's ``Double.toString``.

Reports print doubles the way the original batch programs did: the shortest
digit string that reads back as the same double, with at least one fractional
digit (``10.0``, ``48.75``), and with mantissa and exponent (``1.3360881E7``,
``9.0E-4``) when the magnitude is 10^7 or more or below 10^-3.  The rendering
is built from built-in expressions so it stays on the JVM; it is meant for
report-sized outputs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _shortest_scientific(v: Column) -> Column:
    """Shortest ``d.ddde±XX`` text of a finite double that parses back to it.

    Tries 1 to 17 significant digits, fewest first; ``%e`` rounds correctly,
    so the first candidate that round-trips is the shortest one.
    """
    candidates = F.transform(
        F.sequence(F.lit(0), F.lit(16)),
        lambda k: F.printf(F.concat(F.lit("%."), k.cast("string"), F.lit("e")), v),
    )
    return F.get(F.filter(candidates, lambda s: s.cast("double") == v), 0)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a bound variable."""
    return F.get(F.transform(F.array(value), body), 0)


def _layout(v: Column, digits: Column, exp: Column) -> Column:
    """Java layout of a non-zero finite double from its significant digits and
    decimal exponent (value = d.ddd x 10^exp)."""
    ndig = F.length(digits)
    sign = F.when(v < 0, F.lit("-")).otherwise(F.lit(""))
    # Plain layout, used for 1e-3 <= |v| < 1e7.
    int_part = F.when(ndig > exp + 1, F.substr(digits, F.lit(1), exp + 1)) \
        .otherwise(F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndig)))
    frac_part = F.when(ndig > exp + 1, F.substr(digits, exp + 2)).otherwise(F.lit("0"))
    plain = F.when(exp >= 0, F.concat(int_part, F.lit("."), frac_part)) \
        .otherwise(F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits))
    # Mantissa and exponent layout for everything else.
    rest = F.substr(digits, F.lit(2))
    scientific = F.concat(
        F.substr(digits, F.lit(1), F.lit(1)), F.lit("."),
        F.when(rest == "", F.lit("0")).otherwise(rest), F.lit("E"), exp.cast("string"),
    )
    body = F.when((F.abs(v) >= F.lit(1e-3)) & (F.abs(v) < F.lit(1e7)), plain).otherwise(scientific)
    return F.concat(sign, body)


def java_double_string(col: Column | str) -> Column:
    """Render a double column as Java's shortest ``Double.toString`` text."""
    v = F.col(col) if isinstance(col, str) else col

    def from_scientific(sci: Column) -> Column:
        # sci is like '-1.2345e+07': significant digits without trailing zeros, and the exponent.
        mant = F.regexp_extract(sci, r"^-?([0-9.]+)e", 1)
        digits = F.regexp_replace(F.regexp_replace(mant, r"\.", ""), r"0+$", "")
        parts = F.struct(F.when(digits == "", F.lit("0")).otherwise(digits).alias("d"),
                         F.regexp_extract(sci, r"e([+-][0-9]+)$", 1).cast("int").alias("e"))
        return _let(parts, lambda p: _layout(v, p["d"], p["e"]))

    special = F.isnan(v) | (F.abs(v) == F.lit(float("inf"))) | (v == F.lit(0.0))
    return F.when(v.isNull(), F.lit(None).cast("string")) \
        .when(special, v.cast("string")) \
        .otherwise(_let(_shortest_scientific(v), from_scientific))

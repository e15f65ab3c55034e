"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Unicode white space as the crawler's regular expressions see it: Java's Unicode \s plus the
# four information separators U+001C-U+001F, which Python also treats as white space.
WHITE_SPACE_CLASS = r"[\s\x{1C}-\x{1F}]"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_line_breaks(c: str | Column) -> Column:
    """Remove every carriage return and line feed character."""
    return F.regexp_replace(col_of(c), r"[\r\n]", "")


def trim_white(c: str | Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col_of(c), r"(?U)^" + WHITE_SPACE_CLASS + r"+|" + WHITE_SPACE_CLASS + r"+$", "")


def norm_key(c: str | Column) -> Column:
    """Grouping key for free text such as cities: trimmed and lower-cased."""
    return F.lower(trim_white(c))


def norm_code(c: str | Column) -> Column:
    """Category code as declared in the vocabularies: trimmed and upper-cased."""
    return F.upper(trim_white(c))


def region_query(c: str | Column) -> Column:
    """Search query text for a region, built as the crawler builds it.

    In order: each white-space character becomes %2C%20, each 'ñ' becomes %C3%B1, and the
    stressed lower-case vowels lose their accent. Capitals and 'ü' stay as they are.
    """
    out = F.regexp_replace(col_of(c), r"(?U)" + WHITE_SPACE_CLASS, "%2C%20")
    out = F.replace(out, F.lit("ñ"), F.lit("%C3%B1"))
    return F.translate(out, "áéíóú", "aeiou")


def plain_decimal_text(c: str | Column) -> Column:
    """Decimal in plain notation without trailing fractional zeros or a bare point."""
    value = col_of(c)
    # A small decimal's own text may have an exponent; one between 1 and 2 never has.
    fraction = F.substring((F.abs(value) % 1 + 1).cast("string"), 2, 40)
    return F.concat(F.when(value < 0, "-").otherwise(""), F.floor(F.abs(value)).cast("string"),
                    F.regexp_replace(fraction, r"\.?0*$", ""))


def comma_decimal_text(c: str | Column) -> Column:
    """Decimal as plain text with a decimal comma, as the export writes coordinates."""
    return F.translate(plain_decimal_text(c), ".", ",")

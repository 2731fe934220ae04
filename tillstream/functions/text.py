"""Text cleaning for names, phone numbers, categories and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space as a form trims it (spaces, tabs, newlines
# and other Unicode spaces).  Spark's own trim() removes only the space
# character.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def _c(c):
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(_c(c), _EDGE_SPACE, "")


def blank_to_null(c: Column | str) -> Column:
    """NULL for an empty string."""
    return F.nullif(_c(c), F.lit(""))


def clean_text(c: Column | str) -> Column:
    """Trimmed text, NULL when nothing is left."""
    return blank_to_null(strip_space(c))


def digits(c: Column | str) -> Column:
    """Keep only the digits 0-9."""
    return F.regexp_replace(_c(c), r"[^0-9]", "")


def clean_phone(c: Column | str) -> Column:
    """Phone reduced to digits, NULL when none are left."""
    return blank_to_null(digits(c))


def phone_key(c: Column | str) -> Column:
    """A phone number as one key per line: digits only; a 12-digit number
    starting with the country code 92 is written with a leading 0 instead;
    fewer than 10 digits (or none) gives NULL."""
    return number_key(digits(c))


def number_key(c: Column | str) -> Column:
    """:func:`phone_key` of a number already reduced to digits."""
    d = _c(c)
    d = F.when((F.length(d) == 12) & d.startswith("92"),
               F.concat(F.lit("0"), F.substring(d, 3, 10))).otherwise(d)
    return F.when(F.length(d) >= 10, d)


def fold_key(c: Column | str) -> Column:
    """Trim, collapse inner runs of white space to one space and lower-case;
    an empty result is NULL (missing)."""
    return blank_to_null(folded(c))


def folded(c: Column | str) -> Column:
    """:func:`fold_key` that leaves an empty result as it is."""
    return F.lower(F.regexp_replace(strip_space(c), r"[\s\p{Z}\x{FEFF}]+", " "))


def has_text(c: Column | str) -> Column:
    """True if :func:`clean_text` would leave something, found at the first character that is no white space."""
    return F.coalesce(F.regexp_like(_c(c), F.lit(r"[^\s\p{Z}\x{FEFF}]")), F.lit(False))


def category_key(c: Column | str) -> Column:
    """Category with surrounding spaces and tabs removed and lower-cased;
    'uncategorized' when missing or blank."""
    k = F.lower(F.regexp_replace(_c(c), r"^[ \t]+|[ \t]+$", ""))
    return F.coalesce(blank_to_null(k), F.lit("uncategorized"))


def or_default(c: Column | str, default) -> Column:
    """Replace NULL and '' by a default, as a form's or-default does."""
    return F.coalesce(blank_to_null(c), F.lit(default))


def capitalize(c: Column | str) -> Column:
    """Upper-case the first character only; NULL gives ''."""
    s = F.coalesce(_c(c), F.lit(""))
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 30))


def clip(c: Column | str, n: int = 30) -> Column:
    """The first ``n`` characters."""
    return F.substring(_c(c), 1, n)


def html_escape(c: Column | str) -> Column:
    """Escape the five HTML special characters."""
    s = _c(c)
    for ch, rep in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")):
        s = F.replace(s, F.lit(ch), F.lit(rep))
    return s


def category_label(c: Column | str) -> Column:
    """A category as the menu shows it: first letter upper-cased, 'Other' when missing or ''."""
    return capitalize(F.coalesce(blank_to_null(c), F.lit("Other")))


def components_label(items: Column | str, sep: str = ", ") -> Column:
    """'2x House Burger, 1x Chips' from an array of structs with quantity and product_name."""
    return F.array_join(F.transform(_c(items), lambda x: F.concat(
        x["quantity"].cast("string"), F.lit("x "), x["product_name"])), sep)


def quantity_with_unit(quantity: Column | str, unit: Column | str) -> Column:
    """'5 ltr', or '5' when the unit is missing or blank, as an expense list shows it."""
    return F.concat_ws(" ", _c(quantity).cast("string"), blank_to_null(unit))

"""Text helpers: identifiers, file names, name keys and HTML escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tardio.functions.accents import strip_accents

# Separators used when hashing a tuple of values into one identifier: unit separator
# between fields, record separator standing for NULL.
FIELD_SEP = "\u001f"
NULL_MARK = "\u001e"


def tuple_id(*cols: Column) -> Column:
    """Lower-case hex MD5 of the values as text, NULL written as U+001E, joined by U+001F."""
    parts = [F.coalesce(c.cast("string"), F.lit(NULL_MARK)) for c in cols]
    return F.md5(F.concat_ws(FIELD_SEP, *parts))


def ascii_alnum(x: Column) -> Column:
    """Keep only ASCII letters and digits; NULL becomes ''. Accented letters are dropped."""
    return F.regexp_replace(F.coalesce(x, F.lit("")), "[^a-zA-Z0-9]", "")


def report_file_name(supplier_name: Column, branch_name: Column, ext: str = "csv") -> Column:
    """``Backorder_<supplier>_<branch>.<ext>`` from the display names."""
    return F.concat(
        F.lit("Backorder_"), ascii_alnum(supplier_name), F.lit("_"),
        ascii_alnum(branch_name), F.lit("." + ext),
    )


def trim_space(x: Column) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(x, r"^\s+|\s+$", "")


def norm_text(x: Column) -> Column:
    """Lower-cased with surrounding white space removed."""
    return F.lower(trim_space(x))


def name_key(x: Column) -> Column:
    """Spelling-insensitive key of a display name.

    Accents removed, lower-cased, runs of white space collapsed to one space and
    surrounding white space removed; NULL stays NULL.
    """
    folded = F.lower(strip_accents(x))
    return trim_space(F.regexp_replace(folded, r"\s+", " "))


def html_escape(x: Column) -> Column:
    """Escape '&', '<' and '>' for HTML text ('&' first); NULL becomes ''."""
    e = F.replace(F.coalesce(x, F.lit("")), F.lit("&"), F.lit("&amp;"))
    e = F.replace(e, F.lit("<"), F.lit("&lt;"))
    return F.replace(e, F.lit(">"), F.lit("&gt;"))

"""Column expressions for supplier e-mail addresses.

``clean_email`` pulls one address out of the free text staff typed into the supplier
master; ``email_syntax_ok`` and ``email_domain`` feed the deliverability check, which
joins the domain against the mail-domain list (see ``operators.contacts``). All of them
are built-in Spark expressions, so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Address shape accepted when extracting from free text: local part, '@', one domain
# label, then one or more dotted labels of two or more ASCII letters.
ADDRESS_PATTERN = r"[a-zA-Z0-9Ññ._-]+@[a-zA-Z0-9Ññ_-]+(?:\.[a-zA-Z]{2,})+"

# Full syntax an extracted address must match to be deliverable: dot-separated local
# atoms, a domain whose first label is at most 63 characters with no leading or trailing
# hyphen, and alphabetic top-level labels of 2 to 63 letters.
SYNTAX_PATTERN = (
    r"^[a-zA-Z0-9Ññ_-]+(\.[a-zA-Z0-9Ññ_-]+)*@[a-zA-Z0-9Ññ]([a-zA-Z0-9Ññ-]{0,61}"
    r"[a-zA-Z0-9Ññ])?(\.[a-zA-Z]{2,63})+$"
)

# Longest deliverable address, in UTF-8 bytes.
MAX_ADDRESS_BYTES = 254

# (?d) makes '.' stop only at '\n', so multi-line cells behave like single-line text.
_SQUARE = r"(?d)\[(.*?)\]"
_ANGLE = r"(?d)<(.*?)>"


def _first_group_or_self(x: Column, pattern: str) -> Column:
    # An empty bracket pair still counts as a match, so test for a match first.
    return F.when(x.rlike(pattern), F.regexp_extract(x, pattern, 1)).otherwise(x)


def clean_email(x: Column) -> Column:
    """Extract one address from free text, or NULL.

    Steps: keep the content of the first ``[...]`` if any, then of the first ``<...>``;
    delete leftover brackets; keep what follows the last space, then the last colon;
    return the first address-shaped substring. Case is kept, nothing is trimmed first,
    and NULL in gives NULL out.
    """
    step = _first_group_or_self(x, _SQUARE)
    step = _first_group_or_self(step, _ANGLE)
    step = F.translate(step, "[]<>", "")
    step = F.substring_index(step, " ", -1)
    step = F.substring_index(step, ":", -1)
    return F.regexp_substr(step, F.lit(ADDRESS_PATTERN))


def email_domain(address: Column) -> Column:
    """Lower-cased text after the last '@'; NULL for NULL."""
    return F.lower(F.substring_index(address, "@", -1))


def email_syntax_ok(address: Column) -> Column:
    """True when the address has deliverable syntax and length; False for NULL."""
    return F.coalesce(
        address.rlike(SYNTAX_PATTERN) & (F.octet_length(address) <= MAX_ADDRESS_BYTES),
        F.lit(False),
    )


def first_non_empty(*cols: Column) -> Column:
    """First argument that is neither NULL nor ''; white space counts as a value."""
    return F.coalesce(*[F.nullif(c, F.lit("")) for c in cols])


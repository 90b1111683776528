"""Column-level functions: address cleaning and validation, names, identifiers, HTML."""

from tardio.functions.emails import (
    clean_email,
    email_domain,
    email_syntax_ok,
    first_non_empty,
)
from tardio.functions.text import (
    ascii_alnum,
    html_escape,
    name_key,
    norm_text,
    report_file_name,
    tuple_id,
)

__all__ = [
    "ascii_alnum", "clean_email", "email_domain", "email_syntax_ok", "first_non_empty",
    "html_escape", "name_key", "norm_text", "report_file_name", "tuple_id",
]

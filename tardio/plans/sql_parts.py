"""Building blocks for the DuckDB statements that state what each job returns.

The statements are written independently of the Spark plans, over the input tables
registered as views under their own names, and tests compare the two results.
"""

from __future__ import annotations

from tardio.functions.emails import ADDRESS_PATTERN, MAX_ADDRESS_BYTES, SYNTAX_PATTERN

# Current lines (latest extraction per purchase-order line) and current overdue lines.
CURRENT_OVERDUE_CTE = """
current_lines AS (
    SELECT * FROM backorder_lines
    QUALIFY row_number() OVER (PARTITION BY po_number, po_line
                               ORDER BY extracted_at DESC) = 1
),
overdue AS (
    SELECT * FROM current_lines WHERE qty_open > 0 AND days_late > 0
)"""


def _q(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def clean_sql(col: str, tag: str) -> str:
    """Select-list items computing ``clean_<tag>`` from ``col`` step by step.

    DuckDB lets later select items refer to earlier aliases, so every step is named.
    """
    sq, an = r"\[(.*?)\]", r"<(.*?)>"
    t = f"_{tag}"
    return f"""
    CASE WHEN regexp_matches({col}, {_q(sq)}) THEN regexp_extract({col}, {_q(sq)}, 1)
         ELSE {col} END AS {t}_1,
    CASE WHEN regexp_matches({t}_1, {_q(an)}) THEN regexp_extract({t}_1, {_q(an)}, 1)
         ELSE {t}_1 END AS {t}_2,
    string_split(string_split(translate({t}_2, '[]<>', ''), ' ')[-1], ':')[-1] AS {t}_3,
    CASE WHEN regexp_matches({t}_3, {_q(ADDRESS_PATTERN)})
         THEN regexp_extract({t}_3, {_q(ADDRESS_PATTERN)}, 0) END AS clean_{tag}"""


def valid_sql(address: str) -> str:
    """Boolean expression: deliverable syntax, length and an accepting domain."""
    return f"""coalesce(regexp_matches({address}, {_q(SYNTAX_PATTERN)})
        AND strlen({address}) <= {MAX_ADDRESS_BYTES}
        AND lower(string_split({address}, '@')[-1]) IN
            (SELECT lower(mail_domain) FROM mail_domains WHERE accepts_mail), false)"""


def norm_sql(x: str) -> str:
    """Lower-cased, surrounding white space removed."""
    return f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"


# Contacts: supplier rows with a buyer whose first non-empty address contains '@'.
CONTACTS_CTE = """
contacts AS (
    SELECT DISTINCT supplier_id, contact_name, email1 AS email, email2 AS email_cc,
           assigned_buyer_id
    FROM supplier_master
    WHERE assigned_buyer_id IS NOT NULL
      AND coalesce(nullif(email1, ''), nullif(email2, ''), nullif(email3, '')) LIKE '%@%'
)"""

# Dispatch rows: distinct groups of current overdue lines, every contact, sender account.
DISPATCH_CTE = CURRENT_OVERDUE_CTE + "," + CONTACTS_CTE + """,
groups AS (
    SELECT DISTINCT supplier_id, supplier_name, buyer_id, buyer_name, branch_id,
           branch_name, warehouse_id, warehouse_name
    FROM overdue
),
dispatch AS (
    SELECT g.supplier_id, g.supplier_name, g.buyer_id, g.buyer_name, g.branch_id,
           g.branch_name, g.warehouse_id, g.warehouse_name, b.buyer_email, c.email,
           c.email_cc, b.credential_ref
    FROM groups g
    LEFT JOIN contacts c ON g.supplier_id = c.supplier_id
    LEFT JOIN buyer_accounts b ON g.buyer_id = b.buyer_id
)"""

_ID_FIELDS = ["supplier_id", "supplier_name", "buyer_id", "buyer_name", "branch_id",
              "branch_name", "warehouse_id", "warehouse_name", "email", "email_cc"]
DISPATCH_ID_SQL = "md5(" + " || chr(31) || ".join(
    f"coalesce(CAST({c} AS VARCHAR), chr(30))" for c in _ID_FIELDS) + ")"

def mailing_cte(require_cc: bool = True, keep_cc: str = "invalid",
                per_warehouse: bool = False) -> str:
    """CTEs up to ``messages``: cleaned, validated, policy, statused and messages rows."""
    cc_required = "AND clean_cc IS NOT NULL" if require_cc else ""
    masked = "NOT cc_valid" if keep_cc == "invalid" else "cc_valid"
    wh = "AND o.warehouse_id = s.warehouse_id" if per_warehouse else ""
    return DISPATCH_CTE + f""",
cleaned AS (
    SELECT *, {clean_sql('email', 'email')}, {clean_sql('email_cc', 'cc')},
           {DISPATCH_ID_SQL} AS dispatch_id
    FROM dispatch
),
validated AS (
    SELECT *, {valid_sql('clean_email')} AS email_valid, {valid_sql('clean_cc')} AS cc_valid
    FROM cleaned
    WHERE clean_email IS NOT NULL {cc_required}
),
policy AS (
    SELECT * REPLACE (CASE WHEN {masked} THEN clean_cc END AS clean_cc)
    FROM validated WHERE email_valid
),
statused AS (
    SELECT DISTINCT ON (dispatch_id) *,
           CASE WHEN buyer_email IS NULL OR buyer_email = '' THEN 'no_sender'
                WHEN credential_ref IS NULL OR credential_ref = '' THEN 'no_credential'
                ELSE 'ready' END AS status
    FROM policy
),
messages AS (
    SELECT * FROM statused s
    WHERE status = 'ready'
      AND EXISTS (SELECT 1 FROM overdue o WHERE o.supplier_id = s.supplier_id
                  AND o.branch_id = s.branch_id AND o.buyer_id = s.buyer_id {wh})
)"""


VALIDATED_CTE = mailing_cte()


def file_name_sql(supplier: str, branch: str) -> str:
    return ("'Backorder_' || regexp_replace(coalesce(" + supplier + ", ''), '[^a-zA-Z0-9]', '', 'g')"
            " || '_' || regexp_replace(coalesce(" + branch + ", ''), '[^a-zA-Z0-9]', '', 'g')"
            " || '.csv'")


# The outbox envelope (historic raw addresses), without the HTML body.
OUTBOX_CTE = VALIDATED_CTE + f""",
outbox AS (
    SELECT dispatch_id, supplier_id, supplier_name, buyer_id, buyer_name, branch_id,
           branch_name, warehouse_id, warehouse_name, buyer_email AS mail_from,
           email AS mail_to,
           buyer_email || coalesce(',' || nullif(email_cc, ''), '') AS mail_cc,
           'Reporte de Backorder - ' || supplier_name AS subject,
           {file_name_sql('supplier_name', 'branch_name')} AS file_name
    FROM messages
)"""

REPORT_FIELDS_SQL = ("created_date, po_number, order_ref, item, description, edp, po_line, "
                     "qty, qty_received, qty_open, unit, ship_date, days_late")

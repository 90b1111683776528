"""Jobs over the supplier master: contacts, cleaned addresses and their quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tardio.operators import contacts as C
from tardio.operators.clusters import connected_components, with_component_size
from tardio.plans.sql_parts import CONTACTS_CTE, clean_sql, norm_sql, valid_sql
from tardio.sources import sinks
from tardio.sources.tables import (
    scan_backorder_lines,
    scan_delivery_receipts,
    scan_mail_domains,
    scan_supplier_master,
)

# Trial-run contacts: the two historic trial suppliers, the one of them that gets
# address A as To, two placeholder addresses and the fixed buyer.
TRIAL_SUPPLIERS = (95, 21)
TRIAL_SPECIAL_SUPPLIER = 95
TRIAL_ADDRESS_A = "prueba.a@example.com"
TRIAL_ADDRESS_B = "prueba.b@example.com"
TRIAL_BUYER = 7


SUPPLIER_CONTACTS_DISTINCT_SQL = """
SELECT DISTINCT supplier_id, contact_name, email1, email2, email3, assigned_buyer_id
FROM supplier_master"""


def supplier_contacts_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier master rows without repeats on the contact columns."""
    return C.supplier_contacts_distinct(scan_supplier_master(spark, folder))


CLEAN_EMAILS_SQL = f"""
SELECT supplier_id, email1, email2, email3, clean_e1 AS clean_email1,
       clean_e2 AS clean_email2, clean_e3 AS clean_email3
FROM (SELECT *, {clean_sql('email1', 'e1')}, {clean_sql('email2', 'e2')},
             {clean_sql('email3', 'e3')}
      FROM (SELECT DISTINCT supplier_id, email1, email2, email3 FROM supplier_master))"""


def clean_emails(spark: SparkSession, folder: str) -> DataFrame:
    """The address extracted from each free-text address field of the master."""
    return C.clean_master_emails(scan_supplier_master(spark, folder))


FIRST_AVAILABLE_EMAIL_SQL = """
SELECT DISTINCT supplier_id, contact_name,
       coalesce(nullif(email1, ''), nullif(email2, ''), nullif(email3, '')) AS email
FROM supplier_master
WHERE coalesce(nullif(email1, ''), nullif(email2, ''), nullif(email3, '')) IS NOT NULL"""


def first_available_email(spark: SparkSession, folder: str) -> DataFrame:
    """Each record's first available address, email1 then email2 then email3."""
    return C.first_available_email(scan_supplier_master(spark, folder))


CONTACTABLE_SUPPLIERS_SQL = f"""
WITH {CONTACTS_CTE}
SELECT * FROM contacts"""


def contactable_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Contacts that may receive reports (To from email1, CC from email2)."""
    return C.contactable_suppliers(scan_supplier_master(spark, folder))


OVERRIDE_RECIPIENTS_SQL = f"""
SELECT DISTINCT supplier_id, contact_name,
       CASE WHEN supplier_id = {TRIAL_SPECIAL_SUPPLIER} THEN '{TRIAL_ADDRESS_A}'
            ELSE '{TRIAL_ADDRESS_B}' END AS email,
       CASE WHEN supplier_id = {TRIAL_SPECIAL_SUPPLIER} THEN '{TRIAL_ADDRESS_B}'
            ELSE '{TRIAL_ADDRESS_A}' END AS email_cc,
       CAST({TRIAL_BUYER} AS BIGINT) AS assigned_buyer_id
FROM supplier_master WHERE supplier_id IN {TRIAL_SUPPLIERS}"""


def override_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Trial-run contacts with fixed recipients for the trial suppliers."""
    return C.override_recipients(scan_supplier_master(spark, folder), TRIAL_SUPPLIERS,
                                 TRIAL_SPECIAL_SUPPLIER, TRIAL_ADDRESS_A, TRIAL_ADDRESS_B,
                                 TRIAL_BUYER)


CONTACT_ADDRESS_AUDIT_SQL = f"""
SELECT supplier_id, email, email_cc, clean_email, {valid_sql('clean_email')} AS email_valid,
       clean_cc, {valid_sql('clean_cc')} AS cc_valid
FROM (SELECT *, {clean_sql('email', 'email')}, {clean_sql('email_cc', 'cc')}
      FROM (SELECT DISTINCT supplier_id, email1 AS email, email2 AS email_cc
            FROM supplier_master))"""


def contact_address_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each supplier address pair, cleaned, with the deliverability of each side."""
    return C.contact_address_audit(scan_supplier_master(spark, folder),
                                   scan_mail_domains(spark, folder))


SUPPLIER_CONTACT_FANOUT_SQL = f"""
WITH {CONTACTS_CTE}
SELECT supplier_id, count(*) AS contacts, count(DISTINCT email) AS addresses
FROM contacts GROUP BY supplier_id HAVING count(*) >= 2"""


def supplier_contact_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers with several contact rows, each receiving its own report copy."""
    return C.supplier_contact_fanout(scan_supplier_master(spark, folder))


_CLEANED_ADDRESSES_CTE = f"""
cleaned AS (
    SELECT supplier_id, {clean_sql('email1', 'e1')}, {clean_sql('email2', 'e2')},
           {clean_sql('email3', 'e3')}
    FROM supplier_master),
addresses AS (
    SELECT supplier_id, clean_e1 AS address FROM cleaned WHERE clean_e1 IS NOT NULL
    UNION ALL SELECT supplier_id, clean_e2 FROM cleaned WHERE clean_e2 IS NOT NULL
    UNION ALL SELECT supplier_id, clean_e3 FROM cleaned WHERE clean_e3 IS NOT NULL)"""

UNKNOWN_MAIL_DOMAINS_SQL = f"""
WITH {_CLEANED_ADDRESSES_CTE},
used AS (SELECT supplier_id, lower(string_split(address, '@')[-1]) AS domain
         FROM addresses)
SELECT u.domain, bool_or(d.mail_domain IS NOT NULL) AS listed,
       count(DISTINCT u.supplier_id) AS suppliers
FROM used u LEFT JOIN mail_domains d ON u.domain = d.mail_domain
WHERE NOT coalesce(d.accepts_mail, false)
GROUP BY u.domain"""


def unknown_mail_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Domains of cleaned supplier addresses that are unlisted or refuse mail."""
    return C.unknown_mail_domains(scan_supplier_master(spark, folder),
                                  scan_mail_domains(spark, folder))


SUPPLIER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE {_CLEANED_ADDRESSES_CTE},
links AS (SELECT DISTINCT supplier_id, lower(address) AS mailbox FROM addresses),
edges AS (SELECT DISTINCT a.supplier_id AS src, b.supplier_id AS dst
          FROM links a JOIN links b ON a.mailbox = b.mailbox),
reach(src, dst) AS (
    SELECT src, dst FROM edges
    UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
nodes AS (SELECT DISTINCT supplier_id FROM supplier_master),
comp AS (SELECT n.supplier_id,
                least(n.supplier_id, coalesce(min(r.dst), n.supplier_id)) AS cluster_id
         FROM nodes n LEFT JOIN reach r ON r.src = n.supplier_id
         GROUP BY n.supplier_id)
SELECT supplier_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS size
FROM comp"""


def supplier_identity_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Supplier ids grouped by shared mailboxes (candidate duplicates)."""
    master = scan_supplier_master(spark, folder)
    nodes = master.select(F.col("supplier_id").alias("node")).distinct()
    links = C.mailbox_links(master).select(F.col("supplier_id").alias("node"),
                                           F.col("mailbox").alias("hub"))
    labels = with_component_size(connected_components(nodes, links))
    return labels.select(F.col("node").alias("supplier_id"),
                         F.col("label").alias("cluster_id"), "size")


REPAIR_SUPPLIER_CONTACTS_SQL = f"""
WITH delivered AS (
    SELECT supplier_id, {norm_sql('mail_to')} AS address, sent_at FROM delivery_receipts
    WHERE delivered
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY sent_at DESC, address) = 1
),
raw AS (
    SELECT supplier_id, 1 AS place, email1 AS email FROM supplier_master
    UNION ALL SELECT supplier_id, 2, email2 FROM supplier_master
    UNION ALL SELECT supplier_id, 3, email3 FROM supplier_master
),
listed AS (
    SELECT supplier_id, lower(clean_email) AS address
    FROM (SELECT supplier_id, place, {clean_sql('email', 'email')} FROM raw)
    WHERE {valid_sql('clean_email')}
    QUALIFY row_number() OVER (PARTITION BY supplier_id ORDER BY place, lower(clean_email)) = 1
)
SELECT supplier_id, coalesce(d.address, l.address) AS email,
       CASE WHEN d.address IS NOT NULL THEN 'delivered' WHEN l.address IS NOT NULL THEN 'master'
            ELSE 'none' END AS source, d.sent_at AS last_delivered_at
FROM (SELECT supplier_id FROM backorder_lines UNION SELECT supplier_id FROM supplier_master)
LEFT JOIN delivered d USING (supplier_id) LEFT JOIN listed l USING (supplier_id)"""


def repair_supplier_contacts(spark: SparkSession, folder: str) -> DataFrame:
    """A clean contact table: one address per supplier, proven or listed."""
    return sinks.write_table(
        C.repair_supplier_contacts(scan_backorder_lines(spark, folder),
                                   scan_supplier_master(spark, folder),
                                   scan_mail_domains(spark, folder),
                                   scan_delivery_receipts(spark, folder)),
        sinks.workspace(spark, "contacts"))

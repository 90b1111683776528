"""Supplier contacts: reading the hand-kept master, choosing and checking addresses."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tardio.functions.emails import (
    clean_email,
    email_domain,
    email_syntax_ok,
    first_non_empty,
)
from tardio.functions.text import norm_text

CONTACT_COLUMNS = ["supplier_id", "contact_name", "email", "email_cc", "assigned_buyer_id"]


def supplier_contacts_distinct(master: DataFrame) -> DataFrame:
    """Supplier master rows without repeats on the contact columns (NULLs equal)."""
    return master.select("supplier_id", "contact_name", "email1", "email2", "email3",
                         "assigned_buyer_id").distinct()


def first_available_email(master: DataFrame) -> DataFrame:
    """Each record's first address that is neither NULL nor '', email1 to email3."""
    first = first_non_empty(F.col("email1"), F.col("email2"), F.col("email3"))
    return (master.select("supplier_id", "contact_name", first.alias("email"))
            .where(F.col("email").isNotNull()).distinct())


def contactable_suppliers(master: DataFrame) -> DataFrame:
    """Contacts that may receive reports: a buyer and a usable-looking first address.

    The test looks at the first non-empty of the three addresses, but the contact is
    always email1 as To and email2 as CC, even when email1 is empty.
    """
    first = first_non_empty(F.col("email1"), F.col("email2"), F.col("email3"))
    return (master.where(F.col("assigned_buyer_id").isNotNull()
                         & F.coalesce(first.contains("@"), F.lit(False)))
            .select("supplier_id", "contact_name", F.col("email1").alias("email"),
                    F.col("email2").alias("email_cc"), "assigned_buyer_id")
            .distinct())


def override_recipients(master: DataFrame, ids: Iterable[int], special: int,
                        address_a: str, address_b: str, buyer: int) -> DataFrame:
    """Trial-run contacts: fixed To and CC chosen by supplier id, one fixed buyer.

    The ``special`` supplier gets A as To and B as CC; every other listed supplier the
    reverse.
    """
    ids = [int(i) for i in ids]
    is_special = F.col("supplier_id") == F.lit(int(special))
    keep = F.col("supplier_id").isin(ids) if ids else F.lit(False)
    return (master.where(keep).select("supplier_id", "contact_name").distinct()
            .select("supplier_id", "contact_name",
                    F.when(is_special, F.lit(address_a)).otherwise(F.lit(address_b))
                    .alias("email"),
                    F.when(is_special, F.lit(address_b)).otherwise(F.lit(address_a))
                    .alias("email_cc"),
                    F.lit(int(buyer)).cast("bigint").alias("assigned_buyer_id")))


def clean_emails(df: DataFrame, columns: Iterable[str], prefix: str = "clean_") -> DataFrame:
    """Add ``<prefix><column>`` holding the address extracted from each column."""
    return df.withColumns({prefix + c: clean_email(F.col(c)) for c in columns})


def clean_master_emails(master: DataFrame) -> DataFrame:
    """Distinct raw address triples of each supplier with the cleaned address of each."""
    triples = master.select("supplier_id", "email1", "email2", "email3").distinct()
    return clean_emails(triples, ["email1", "email2", "email3"])


def accepting_domains(domains: DataFrame) -> DataFrame:
    """Lower-cased mail domains that accept mail."""
    return (domains.where(F.col("accepts_mail"))
            .select(F.lower("mail_domain").alias("_domain")).distinct())


def validate_emails(df: DataFrame, domains: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add one validity flag per address column: ``{address_column: flag_column}``.

    Valid means deliverable syntax, at most 254 bytes, and a domain listed as accepting
    mail; NULL and unknown domains are invalid. Each column is a left join against the
    (broadcast) accepting-domain list, so the check is one pass with no shuffle.
    """
    ok = accepting_domains(domains)
    out = df
    for address, flag in columns.items():
        tag = f"_ok_{flag}"
        lookup = ok.select(F.col("_domain").alias(f"_d_{flag}"), F.lit(True).alias(tag))
        out = (out.join(lookup, email_domain(F.col(address)) == F.col(f"_d_{flag}"), "left")
               .withColumn(flag, email_syntax_ok(F.col(address)) & F.coalesce(F.col(tag),
                                                                           F.lit(False)))
               .drop(f"_d_{flag}", tag))
    return out


def contact_address_audit(master: DataFrame, domains: DataFrame) -> DataFrame:
    """Every distinct (supplier, To, CC) with cleaned values and their deliverability."""
    pairs = master.select("supplier_id", F.col("email1").alias("email"),
                          F.col("email2").alias("email_cc")).distinct()
    cleaned = pairs.withColumns({"clean_email": clean_email(F.col("email")),
                                 "clean_cc": clean_email(F.col("email_cc"))})
    checked = validate_emails(cleaned, domains, {"clean_email": "email_valid",
                                                 "clean_cc": "cc_valid"})
    return checked.select("supplier_id", "email", "email_cc", "clean_email", "email_valid",
                          "clean_cc", "cc_valid")


def supplier_contact_fanout(master: DataFrame) -> DataFrame:
    """Suppliers with two or more contact rows; each would get its own copy of a report."""
    return (contactable_suppliers(master).groupBy("supplier_id")
            .agg(F.count("*").alias("contacts"),
                 F.count_distinct("email").alias("addresses"))
            .where(F.col("contacts") >= 2))


def _cleaned_addresses(master: DataFrame) -> DataFrame:
    """One row per supplier row and address column with a non-NULL cleaned address."""
    stacked = master.select(
        "supplier_id",
        F.explode(F.array(*[clean_email(F.col(c)) for c in ("email1", "email2", "email3")]))
        .alias("address"))
    return stacked.where(F.col("address").isNotNull())


def unknown_mail_domains(master: DataFrame, domains: DataFrame) -> DataFrame:
    """Domains of cleaned supplier addresses that are unlisted or refuse mail."""
    used = _cleaned_addresses(master).select("supplier_id",
                                             email_domain(F.col("address")).alias("domain"))
    listed = domains.select(F.col("mail_domain").alias("domain"), "accepts_mail")
    return (used.join(listed, "domain", "left")
            .where(~F.coalesce(F.col("accepts_mail"), F.lit(False)))
            .groupBy("domain")
            .agg(F.max(F.col("accepts_mail").isNotNull()).alias("listed"),
                 F.count_distinct("supplier_id").alias("suppliers")))


def mailbox_links(master: DataFrame) -> DataFrame:
    """Distinct (supplier_id, mailbox) where mailbox is a lower-cased cleaned address."""
    return (_cleaned_addresses(master)
            .select("supplier_id", F.lower("address").alias("mailbox")).distinct())


def delivered_addresses(receipts: DataFrame) -> DataFrame:
    """The address of each supplier's last delivered mail (ties: the first in order)."""
    sent = (receipts.where("delivered")
            .groupBy("supplier_id", norm_text(F.col("mail_to")).alias("delivered_to"))
            .agg(F.max("sent_at").alias("last_delivered_at")))
    best = Window.partitionBy("supplier_id").orderBy(F.desc("last_delivered_at"), "delivered_to")
    return sent.withColumn("_n", F.row_number().over(best)).where("_n = 1").drop("_n")


def valid_addresses(master: DataFrame, domains: DataFrame) -> DataFrame:
    """Deliverable addresses of each supplier, normalised, with the field they stand in.

    ``place`` is 0 for email1, 1 for email2 and 2 for email3.
    """
    stacked = master.select("supplier_id", F.posexplode(F.array(
        *[clean_email(F.col(c)) for c in ("email1", "email2", "email3")])).alias("place", "address"))
    return (validate_emails(stacked.where("address IS NOT NULL").distinct(), domains,
                            {"address": "valid"})
            .where("valid").select("supplier_id", "place", norm_text(F.col("address")).alias("address")))


def listed_addresses(master: DataFrame, domains: DataFrame) -> DataFrame:
    """Each supplier's first valid address: any email1 before any email2, then email3."""
    first = F.min(F.struct("place", "address")).alias("f")
    return valid_addresses(master, domains).groupBy("supplier_id").agg(first).select(
        "supplier_id", F.col("f.address").alias("listed"))


def repair_supplier_contacts(lines: DataFrame, master: DataFrame, domains: DataFrame,
                             receipts: DataFrame) -> DataFrame:
    """The one address to write to for every supplier, by order of evidence.

    An address that mail was delivered to comes first, then a valid one of the master;
    ``source`` is ``none`` for suppliers that staff must ask for an address.
    """
    known = lines.select("supplier_id").union(master.select("supplier_id")).distinct()
    source = (F.when(F.col("delivered_to").isNotNull(), "delivered")
              .when(F.col("listed").isNotNull(), "master").otherwise("none"))
    return (known.join(delivered_addresses(receipts), "supplier_id", "left")
            .join(listed_addresses(master, domains), "supplier_id", "left")
            .select("supplier_id", F.coalesce("delivered_to", "listed").alias("email"),
                    source.alias("source"), "last_delivered_at"))

"""Bounce risk of recipient addresses, learned from past delivery receipts.

The model is an empirical-Bayes bounce rate: an address's own bounces and attempts,
shrunk towards its domain's rate, which is in turn shrunk towards the overall rate.
Fitting is three grouped counts over the training receipts, and scoring is two joins,
so both run as ordinary distributed aggregates however many receipts there are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardio.functions.text import norm_text
from tardio.operators.receipts import recipient_domain

# Pseudo-attempts given to the prior when shrinking an address (towards its domain)
# and a domain (towards all receipts).
ADDRESS_PRIOR_WEIGHT = 5.0
DOMAIN_PRIOR_WEIGHT = 2.0


def labelled_examples(receipts: DataFrame) -> DataFrame:
    """Receipts with a known outcome: label 1 for a bounce, 0 for a delivery."""
    return (receipts.where(F.col("delivered").isNotNull())
            .select(norm_text(F.col("mail_to")).alias("mail_to"),
                    recipient_domain(F.col("mail_to")).alias("domain"), "sent_at",
                    F.when(F.col("delivered"), 0).otherwise(1).alias("label")))


def fit_bounce_rates(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-address and per-domain smoothed bounce rates from labelled examples."""
    overall = examples.agg(((F.sum("label") + F.lit(1.0)) / (F.count("*") + F.lit(2.0)))
                           .alias("_p0")).withColumn("_k", F.lit(1))
    domains = (examples.groupBy("domain")
               .agg(F.sum("label").alias("_b"), F.count("*").alias("_n"))
               .withColumn("_k", F.lit(1)).join(F.broadcast(overall), "_k")
               .select("domain", ((F.col("_b") + DOMAIN_PRIOR_WEIGHT * F.col("_p0"))
                                  / (F.col("_n") + DOMAIN_PRIOR_WEIGHT)).alias("domain_rate")))
    addresses = (examples.groupBy("mail_to")
                 .agg(F.sum("label").alias("bounces"), F.count("*").alias("attempts")))
    return addresses, domains.unionByName(
        overall.select(F.lit(None).cast("string").alias("domain"),
                       F.col("_p0").alias("domain_rate")))


def score_addresses(addresses: DataFrame, fitted: tuple[DataFrame, DataFrame]) -> DataFrame:
    """Bounce probability of each address in ``addresses`` (columns mail_to, domain).

    Unseen addresses take their domain's rate; unseen domains the overall rate (kept
    as the NULL-domain row of the domain table).
    """
    seen, domains = fitted
    overall = domains.where(F.col("domain").isNull()).select(
        F.col("domain_rate").alias("_p0"), F.lit(1).alias("_k"))
    known = domains.where(F.col("domain").isNotNull())
    prior = F.coalesce(F.col("domain_rate"), F.col("_p0"))
    b = F.coalesce(F.col("bounces"), F.lit(0))
    n = F.coalesce(F.col("attempts"), F.lit(0))
    return (addresses.withColumn("_k", F.lit(1)).join(F.broadcast(overall), "_k")
            .join(known, "domain", "left").join(seen, "mail_to", "left")
            .select("mail_to", ((b + ADDRESS_PRIOR_WEIGHT * prior) / (n + ADDRESS_PRIOR_WEIGHT))
                    .cast("double").alias("bounce_probability")))


def bounce_risk_scores(receipts: DataFrame,
                       train_before: dt.datetime = dt.datetime(2026, 3, 9)) -> DataFrame:
    """One bounce probability per normalised recipient address over all receipts,
    learned from labelled receipts sent before ``train_before``."""
    examples = labelled_examples(receipts)
    fitted = fit_bounce_rates(examples.where(F.col("sent_at") < F.lit(train_before)))
    addresses = (receipts.select(norm_text(F.col("mail_to")).alias("mail_to"),
                                 recipient_domain(F.col("mail_to")).alias("domain"))
                 .distinct())
    return score_addresses(addresses, fitted)

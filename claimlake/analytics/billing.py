"""Denial rates, duplicate billing detection and trimmed mean prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from claimlake.functions.money import total
from claimlake.functions.numbers import ratio
from claimlake.operators.dedup import (
    first_per_key_with_duplicate_count,
    find_duplicate_candidates,
)
from claimlake.operators.joins import lookup
from claimlake.operators.trimming import trim_outliers
from claimlake.silver.cleaning import CLAIM_STATUSES
from claimlake.workspace import materialize

# Claims that match on these columns are treated as billing the same service.
DUPLICATE_BILLING_KEYS = [
    "patient_id",
    "provider_id",
    "service_date",
    "procedure_code",
    "billed_amount",
]


def denial_rates(claims: DataFrame) -> DataFrame:
    """Aggregate claim outcomes by payer and procedure. The denial rate excludes pending claims."""
    status = col("claim_status")
    adjudicated_count = col("paid_count") + col("denied_count")
    return (
        claims.groupBy("payer", "procedure_code")
        .agg(
            count("*").alias("claim_count"),
            *(
                count_if(status == name).alias(f"{name}_count")
                for name in CLAIM_STATUSES
            ),
            *(
                total(when(status == name, col("billed_amount"))).alias(
                    f"{name}_billed_amount"
                )
                for name in ("denied", "pending")
            ),
        )
        .withColumn("denial_rate", ratio("denied_count", adjudicated_count))
    )


def find_duplicate_billing(claims: DataFrame) -> DataFrame:
    """Return duplicate claims, each paired with the original (lowest claim ID) for the service."""
    value_cols = ["claim_id", "paid_amount"]
    billed = materialize(
        claims.dropna(subset=DUPLICATE_BILLING_KEYS).select(
            *DUPLICATE_BILLING_KEYS, *value_cols
        )
    )
    candidates = materialize(find_duplicate_candidates(billed, DUPLICATE_BILLING_KEYS))
    originals = (
        first_per_key_with_duplicate_count(
            candidates, DUPLICATE_BILLING_KEYS, [col("claim_id")], value_cols
        )
        .filter(col("rows_removed") > 0)
        .withColumnsRenamed(
            {"claim_id": "original_claim_id", "paid_amount": "original_paid"}
        )
    )
    both_paid = (col("paid_amount") > 0) & (col("original_paid") > 0)
    return (
        lookup(candidates, originals, DUPLICATE_BILLING_KEYS, "inner")
        .filter(col("claim_id") != col("original_claim_id"))
        .select(
            "claim_id",
            "original_claim_id",
            (col("rows_removed") + 1).alias("group_size"),
            *DUPLICATE_BILLING_KEYS,
            "paid_amount",
            coalesce(both_paid, lit(False)).alias("paid_twice"),
        )
    )


def trimmed_mean_prices(
    claims: DataFrame, num_stddevs: int = 3, max_iterations: int = 10
) -> DataFrame:
    """Compute the mean billed amount per claim type and procedure.

    Outliers are trimmed first so that data entry errors do not skew the mean.
    """
    group_keys = ["claim_type", "procedure_code"]
    priced_claims = claims.dropna(subset=group_keys).filter(col("billed_amount") > 0)
    billed_cents = (col("billed_amount") * 100).cast("bigint")
    return trim_outliers(
        priced_claims, group_keys, billed_cents, num_stddevs, max_iterations
    ).select(
        *group_keys,
        col("row_count").alias("claim_count"),
        "kept_count",
        (col("kept_mean") / 100).alias("trimmed_mean_billed"),
        (col("kept_max") / 100).alias("highest_kept_billed"),
        col("trims").alias("trim_rounds"),
    )

"""Release quarantined claims once a valid correction has been received."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, row_number, struct

from claimlake.functions.money import to_money
from claimlake.operators.dedup import first_per_key
from claimlake.quality import rules
from claimlake.silver.cleaning import (
    arrival_order,
    filter_claims_with_invalid_copy,
    quarantined_claims,
    clean_valid_claims,
)
from claimlake.workspace import materialize


class QuarantineReview(NamedTuple):
    """Cleaned corrections, claims still in quarantine, and one report row per reviewed claim."""

    released: DataFrame
    held: DataFrame
    report: DataFrame


def review_quarantine(claims: DataFrame) -> QuarantineReview:
    """Match each claim whose earliest record is invalid to its earliest valid record, if any."""
    candidates = filter_claims_with_invalid_copy(claims)
    earliest_by_validity = first_per_key(
        candidates.withColumn("invalid", rules.is_invalid()),
        ["claim_id", "invalid"],
        arrival_order(),
    )
    claim_window = Window.partitionBy("claim_id").orderBy(*arrival_order())
    quarantined = materialize(
        earliest_by_validity.withColumns(
            {
                "is_first": row_number().over(claim_window) == 1,
                "correction": lead(struct(*claims.columns)).over(claim_window),
            }
        )
        .filter(col("is_first") & col("invalid"))
        .select(*claims.columns, "correction")
    )
    has_correction = col("correction").isNotNull()
    return QuarantineReview(
        released=clean_valid_claims(
            quarantined.filter(has_correction).select("correction.*")
        ),
        held=quarantined_claims(quarantined.filter(~has_correction).drop("correction")),
        report=quarantined.select(
            "claim_id",
            rules.quarantine_reason().alias("quarantine_reason"),
            has_correction.alias("released"),
            col("correction.source_position").alias("corrected_position"),
            col("correction.batch_id").alias("corrected_batch_id"),
            to_money(col("correction.paid_amount")).alias("corrected_paid_amount"),
        ),
    )

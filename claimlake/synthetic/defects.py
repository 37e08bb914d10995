"""Inject known numbers of defects into valid claims to verify that quality checks detect them."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count_if,
    date_sub,
    explode,
    lit,
    struct,
    when,
)

from claimlake.operators.counting import row_counts
from claimlake.operators.sampling import sample_condition, sample_size
from claimlake.quality.rules import (
    DUPLICATE_ROWS,
    INVALID_DISCHARGE,
    MISSING_DIAGNOSIS,
    NEGATIVE_PAYMENT,
)
from claimlake.silver.cleaning import is_inpatient
from claimlake.sources.batch_folders import write_batch_folder
from claimlake.workspace import run_concurrently

# Fraction of all claims that gets each defect, and the amount used for negative payments.
DEFECT_RATES = {
    MISSING_DIAGNOSIS: 0.015,
    NEGATIVE_PAYMENT: 0.01,
    INVALID_DISCHARGE: 0.005,
    DUPLICATE_ROWS: 0.01,
}
INJECTED_NEGATIVE_PAYMENT = -50.0

# Template for the source file name recorded in a test batch.
SOURCE_FILE_NAME = "medicare_claims_{batch_id}.csv"


class DefectiveClaims(NamedTuple):
    """Claims with injected defects, and the count for each defect type."""

    claims: DataFrame
    planted: dict[str, int]


def inject_defects(
    claims: DataFrame, seed: int, rates: Mapping[str, float] = DEFECT_RATES
) -> DefectiveClaims:
    """Inject defects into exact-size random samples of ``claims``.

    The input must be valid and have unique IDs. The three value defects are sampled independently
    and may overlap in one claim. Only unmodified claims are duplicated, so duplicates never inflate
    another defect count. ``claims`` is scanned several times.
    """
    is_dated_inpatient = coalesce(
        is_inpatient() & col("service_date").isNotNull(), lit(False)
    )
    claim_count, inpatient_count = claims.agg(
        F.count("*"), count_if(is_dated_inpatient)
    ).first()
    defect_counts = {
        defect: sample_size(claim_count, rates[defect]) for defect in DEFECT_RATES
    }
    defect_counts[INVALID_DISCHARGE] = min(
        defect_counts[INVALID_DISCHARGE], inpatient_count
    )

    def build_defect_mask(
        defect: str, is_eligible: Column, population_size: int
    ) -> Column:
        eligible_df = claims.filter(is_eligible)
        size = defect_counts[defect]
        return is_eligible & sample_condition(
            eligible_df, "claim_id", size, population_size, seed, defect
        )

    has_missing_diagnosis, has_negative_payment, has_invalid_discharge = (
        run_concurrently(
            claims.sparkSession,
            partial(build_defect_mask, MISSING_DIAGNOSIS, lit(True), claim_count),
            partial(build_defect_mask, NEGATIVE_PAYMENT, lit(True), claim_count),
            partial(
                build_defect_mask,
                INVALID_DISCHARGE,
                is_dated_inpatient,
                inpatient_count,
            ),
        )
    )
    is_unmodified = ~(
        has_missing_diagnosis | has_negative_payment | has_invalid_discharge
    )
    is_duplicated = build_defect_mask(
        DUPLICATE_ROWS, is_unmodified, claims.filter(is_unmodified).count()
    )

    overrides = {
        "diagnosis_code": when(has_missing_diagnosis, None),
        "diagnosis_description": when(has_missing_diagnosis, None),
        "paid_amount": when(has_negative_payment, INJECTED_NEGATIVE_PAYMENT),
        "discharge_date": when(has_invalid_discharge, date_sub("service_date", 1)),
    }
    copies = explode(array_repeat(lit(0), is_duplicated.cast("int") + 1))
    defective_df = claims.withColumn("copy", copies).withColumns(
        {name: override.otherwise(col(name)) for name, override in overrides.items()}
    )
    return DefectiveClaims(defective_df.drop("copy"), defect_counts)


def write_test_batch(
    root: str,
    batch_id: str,
    defective_claims: DefectiveClaims,
    reference_tables: Mapping[str, DataFrame],
    seed: int,
    run_time: datetime,
) -> None:
    """Write claims and any reference tables as a new raw batch with a manifest of its defects."""
    metadata_columns = {
        "batch_id": lit(batch_id),
        "ingestion_timestamp_utc": lit(run_time),
        "source_file_name": lit(SOURCE_FILE_NAME.format(batch_id=batch_id)),
    }
    tables = {**reference_tables, "claims": defective_claims.claims}
    row_counts_df = row_counts(tables).withColumnRenamed(
        "claims", "claims_including_duplicates"
    )
    defect_columns = (
        lit(count).alias(defect) for defect, count in defective_claims.planted.items()
    )
    manifest_df = row_counts_df.select(
        lit(batch_id).alias("batch_id"),
        lit(seed).alias("seed"),
        lit(run_time).alias("created_at_utc"),
        struct("*").alias("record_counts"),
        struct(*defect_columns).alias("intentional_quality_issues"),
    )
    output_tables = {
        name: df.withColumns(metadata_columns) for name, df in tables.items()
    }
    write_batch_folder(root, batch_id, output_tables, manifest_df)

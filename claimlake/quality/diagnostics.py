"""Diagnostic reports for tracing a data quality issue to a claim, column, file or provider."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    inline,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import StructField

from claimlake.functions.numbers import ratio, sum_or_zero, nan_to_null
from claimlake.functions.text import is_blank
from claimlake.operators.dedup import (
    first_per_key_with_duplicate_count,
    find_duplicate_candidates,
)
from claimlake.operators.joins import lookup
from claimlake.quality import rules
from claimlake.quality.profile import ROW_IDENTITY_COLUMNS
from claimlake.schemas import CLAIM_CONTENT, DATE, DOUBLE, STRING
from claimlake.silver.cleaning import UNKNOWN_CODE, arrival_order, is_inpatient


def find_duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return one row per duplicated claim ID, flagging those with conflicting versions."""
    version_count = count_distinct(struct(*CLAIM_CONTENT.names))
    return (
        find_duplicate_candidates(claims, ["claim_id"])
        .groupBy(*ROW_IDENTITY_COLUMNS)
        .agg(
            count("*").alias("copies"),
            F.min("source_position").alias("first_position"),
            F.max("source_position").alias("last_position"),
        )
        .groupBy("claim_id")
        .agg(
            F.sum("copies").alias("row_count"),
            F.sum(col("copies") - 1).alias("exact_copy_count"),
            version_count.alias("version_count"),
            (version_count > 1).alias("conflicting"),
            count_distinct("batch_id").alias("batch_count"),
            F.min("first_position").alias("first_position"),
            F.max("last_position").alias("last_position"),
        )
        .filter(col("row_count") > 1)
    )


def find_defect_free_claims(claims: DataFrame) -> DataFrame:
    """Return one row per claim ID that has no defective rows."""
    return (
        claims.groupBy("claim_id")
        .agg(
            count("*").alias("row_count"),
            F.min("source_position").alias("first_position"),
            bool_or(rules.is_defective()).alias("ever_defective"),
        )
        .filter(~col("ever_defective"))
        .drop("ever_defective")
    )


def check_key_uniqueness(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """Return a one-row uniqueness summary for ``key``, including the worst-case join fan-out."""
    non_null_key_rows = when(col(key).isNotNull(), col("count"))
    return (
        df.groupBy(key)
        .count()
        .agg(
            lit(table_name).alias("table_name"),
            lit(key).alias("key_column"),
            sum_or_zero("count").alias("row_count"),
            sum_or_zero(when(col(key).isNull(), col("count"))).alias("null_key_rows"),
            count(key).alias("distinct_keys"),
            count_if(non_null_key_rows > 1).alias("repeated_keys"),
            coalesce(F.max(non_null_key_rows), lit(0)).alias("max_rows_per_key"),
        )
        .withColumn("is_unique", col("repeated_keys") == 0)
    )


def _to_profile_struct(field: StructField) -> Column:
    """Build a (column_name, text, number) struct, which avoids casting numbers to strings."""
    text = lit(None).cast(STRING)
    number = lit(None)
    if field.dataType == STRING:
        text = col(field.name)
    elif field.dataType == DATE:
        number = unix_date(field.name)
    else:
        number = nan_to_null(field.name)
    return struct(
        lit(field.name).alias("column_name"),
        text.alias("text"),
        number.cast(DOUBLE).alias("number"),
    )


def profile_columns(claims: DataFrame) -> DataFrame:
    """Compute null, blank and exact distinct counts per batch and claim column."""
    is_null = col("text").isNull() & col("number").isNull()
    is_blank_text = coalesce(is_blank(col("text")), lit(False))
    return (
        claims.select(
            "batch_id", inline(array(*map(_to_profile_struct, CLAIM_CONTENT)))
        )
        .groupBy("batch_id", "column_name", "text", "number")
        .count()
        .groupBy("batch_id", "column_name")
        .agg(
            F.sum("count").alias("row_count"),
            sum_or_zero(when(is_null, col("count"))).alias("null_count"),
            sum_or_zero(when(is_blank_text, col("count"))).alias("blank_count"),
            count_if(~is_null & ~is_blank_text).alias("distinct_count"),
        )
    )


def reconcile_control_totals(
    claims: DataFrame, declared_row_counts: DataFrame
) -> DataFrame:
    """Compare each file's received row count with the count declared in its manifest."""
    received = col("received_rows")
    declared = col("declared_rows")
    status = (
        when(col("announced").isNull(), "no_manifest")
        .when(declared.isNull(), "unreadable_manifest")
        .when(received == declared, "ok")
        .when(received == 0, "file_missing")
        .otherwise("count_differs")
    )
    return (
        claims.groupBy("source_file_name")
        .agg(count("*").alias("received_rows"))
        .join(
            declared_row_counts.withColumn("announced", lit(True)),
            "source_file_name",
            "full",
        )
        .fillna(0, ["received_rows"])
        .select(
            "source_file_name",
            received,
            declared,
            (received - declared).alias("row_difference"),
            status.alias("status"),
        )
    )


def compute_provider_defect_rates(claims: DataFrame) -> DataFrame:
    """Compute duplicate, quarantined and imputed counts and the defect rate per provider."""
    is_invalid = rules.is_invalid()
    flagged = claims.withColumns(
        {
            "invalid": is_invalid,
            "imputed": ~is_invalid & rules.needs_diagnosis_imputation(),
        }
    )
    deduplicated = first_per_key_with_duplicate_count(
        flagged, ["claim_id"], arrival_order(), ["provider_id", "invalid", "imputed"]
    )
    defective_count = col("quarantined_count") + col("imputed_count")
    return (
        deduplicated.dropna(subset=["provider_id"])
        .groupBy("provider_id")
        .agg(
            count("*").alias("claim_count"),
            F.sum("rows_removed").alias("duplicate_rows"),
            count_if("invalid").alias("quarantined_count"),
            count_if("imputed").alias("imputed_count"),
        )
        .withColumn("defect_rate", ratio(defective_count, "claim_count"))
    )


def _consistency_rules() -> dict[str, Column]:
    paid = col("paid_amount")
    allowed = col("allowed_amount")
    reference_description = col("listed_description")
    has_missing_dates = col("admission_date").isNull() | col("discharge_date").isNull()
    description_matches = reference_description.eqNullSafe(col("diagnosis_description"))
    return {
        "paid_above_allowed": paid > allowed,
        "allowed_above_billed": allowed > col("billed_amount"),
        "payment_without_paid_status": col("claim_status").isin("denied", "pending")
        & (paid > 0),
        "inpatient_without_dates": is_inpatient() & has_missing_dates,
        "negative_stay": col("length_of_stay_days") < 0,
        "before_enrollment": col("service_date") < col("enrollment_start_date"),
        "unlisted_diagnosis": reference_description.isNull()
        & (col("diagnosis_code") != UNKNOWN_CODE),
        "description_differs": reference_description.isNotNull() & ~description_matches,
    }


def find_inconsistent_claims(
    silver_claims: DataFrame, patients: DataFrame, diagnosis_codes: DataFrame
) -> DataFrame:
    """Return one row per clean claim and violated cross-field, enrollment or diagnosis rule."""
    descriptions = diagnosis_codes.withColumnRenamed(
        "diagnosis_description", "listed_description"
    )
    enrollments = patients.select("patient_id", "enrollment_start_date")
    enriched = lookup(
        lookup(silver_claims, enrollments, ["patient_id"]),
        descriptions,
        ["diagnosis_code"],
    )
    violations = array(
        *(when(condition, name) for name, condition in _consistency_rules().items())
    )
    return enriched.select(
        "claim_id", explode(violations).alias("rule_name"), "batch_id", "paid_amount"
    ).dropna(subset=["rule_name"])

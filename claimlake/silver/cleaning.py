"""Silver cleaning steps: deduplicate, standardise, quarantine, impute and derive, in that order.

The order matters. A claim is validated on its earliest record, even if a later duplicate is valid,
and a quarantined claim keeps its original amounts and diagnosis.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, month, struct, when, year

from claimlake.functions.money import to_money
from claimlake.functions.numbers import nan_to_null
from claimlake.functions.text import normalise
from claimlake.operators.dedup import (
    earliest_first,
    first_per_key,
    first_per_key_low_shuffle,
    latest_first,
)
from claimlake.operators.key_filter import filter_by_keys
from claimlake.quality import rules
from claimlake.schemas import AMOUNT_COLUMNS
from claimlake.sources.raw import read_table
from claimlake.workspace import materialize

ARRIVAL_COLUMNS = ("ingestion_timestamp_utc", "source_position")
CLAIM_TYPES = ("inpatient", "outpatient", "professional", "pharmacy")
CLAIM_STATUSES = ("paid", "denied", "pending")

# Default values imputed for a missing diagnosis.
UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_DESCRIPTION = "Unknown diagnosis"


def arrival_order() -> list[Column]:
    """Return sort expressions that order raw rows by arrival, earliest first."""
    return earliest_first(*ARRIVAL_COLUMNS)


def revision_order() -> list[Column]:
    """Return sort expressions that order the versions of a claim, latest first."""
    return latest_first(*ARRIVAL_COLUMNS)


def is_inpatient() -> Column:
    """Return a predicate for inpatient claims. Expects a standardised ``claim_type``."""
    return col("claim_type") == "inpatient"


def deduplicate_keep_earliest(
    claims: DataFrame,
    group_by: Sequence[str] = (),
    in_place: bool = False,
    reused: bool = False,
) -> DataFrame:
    """Keep the earliest record for each claim, globally or within each ``group_by`` group.

    The default uses one scan and one shuffle, which suits reports on a few columns. Jobs that write
    full rows should set ``in_place``, which scans the claims several times but shuffles only the
    duplicated ones. If several actions use the result, also set ``reused`` so that duplicates are
    detected only once.
    """
    keys = ["claim_id", *group_by]
    if in_place:
        return first_per_key_low_shuffle(
            claims, keys, arrival_order(), gather_by=group_by, reused=reused
        )
    return first_per_key(claims, keys, arrival_order())


def filter_claims_with_invalid_copy(claims: DataFrame) -> DataFrame:
    """Return all records of claims with an invalid record. Only these few can be quarantined."""
    invalid_ids = claims.filter(rules.is_invalid()).select("claim_id").distinct()
    return filter_by_keys(claims, materialize(invalid_ids))


def standardise(claims: DataFrame) -> DataFrame:
    """Normalise claim type and status to their canonical values."""
    return claims.withColumns(
        {
            "claim_type": normalise(col("claim_type"), CLAIM_TYPES),
            "claim_status": normalise(col("claim_status"), CLAIM_STATUSES),
        }
    )


def impute_diagnosis(
    claims: DataFrame, description: str = UNKNOWN_DESCRIPTION
) -> DataFrame:
    """Impute ``UNKNOWN_CODE`` and ``description`` for claims with no diagnosis code."""
    defaults = {"diagnosis_code": UNKNOWN_CODE, "diagnosis_description": description}
    is_missing = rules.needs_diagnosis_imputation()
    return claims.withColumns(
        {
            name: when(is_missing, value).otherwise(col(name))
            for name, value in defaults.items()
        }
    )


def with_exact_amounts(claims: DataFrame) -> DataFrame:
    """Convert the amount columns to decimals with cent precision."""
    return claims.withColumns({name: to_money(col(name)) for name in AMOUNT_COLUMNS})


def derive_fields(claims: DataFrame) -> DataFrame:
    """Add the service year and month, and the length of stay for inpatient claims."""
    length_of_stay = datediff("discharge_date", "admission_date")
    return claims.withColumns(
        {
            "service_year": year("service_date"),
            "service_month": month("service_date"),
            "length_of_stay_days": when(is_inpatient(), length_of_stay),
        }
    )


def clean_valid_claims(
    deduplicated: DataFrame, unknown_description: str = UNKNOWN_DESCRIPTION
) -> DataFrame:
    """Filter deduplicated claims to those that pass validation, and clean them."""
    return (
        deduplicated.filter(~rules.is_invalid())
        .transform(standardise)
        .transform(impute_diagnosis, unknown_description)
        .transform(with_exact_amounts)
        .transform(derive_fields)
    )


def quarantined_claims(deduplicated: DataFrame, separator: str = ";") -> DataFrame:
    """Return the rows that ``clean_valid_claims`` excludes, with their ``quarantine_reason``."""
    return (
        deduplicated.filter(rules.is_invalid())
        .transform(standardise)
        .withColumn("quarantine_reason", rules.quarantine_reason(separator))
        .withColumns({name: nan_to_null(name) for name in AMOUNT_COLUMNS})
    )


def clean_or_quarantine_claims(claims: DataFrame) -> DataFrame:
    """Process each row as ``clean_valid_claims`` or ``quarantined_claims`` would, adding ``layer``.

    Valid and quarantined rows share one schema here, so amounts remain doubles.
    """
    is_invalid = col("quarantine_reason").isNotNull()
    cleaned_columns = ("diagnosis_code", "diagnosis_description", *AMOUNT_COLUMNS)
    original_if_invalid = {
        name: when(is_invalid, col("as_sent")[name]).otherwise(col(name))
        for name in cleaned_columns
    }
    return (
        standardise(claims)
        .withColumns({name: nan_to_null(name) for name in AMOUNT_COLUMNS})
        .withColumn("quarantine_reason", rules.quarantine_reason())
        .withColumn("as_sent", struct(*cleaned_columns))
        .transform(impute_diagnosis)
        .transform(with_exact_amounts)
        .transform(derive_fields)
        .withColumns(original_if_invalid)
        .withColumn("layer", when(is_invalid, "quarantine").otherwise("silver"))
        .drop("as_sent")
    )


def clean_claims(
    claims: DataFrame, group_by: Sequence[str] = (), in_place: bool = False
) -> DataFrame:
    """Build Silver claims from raw rows. For ``in_place``, see ``deduplicate_keep_earliest``."""
    return clean_valid_claims(deduplicate_keep_earliest(claims, group_by, in_place))


def read_clean_claims(
    spark: SparkSession, data_dir: str, in_place: bool = False
) -> DataFrame:
    """Read the raw claims of all batches in ``data_dir`` and return them as Silver claims."""
    return clean_claims(read_table(spark, data_dir, "claims"), in_place=in_place)

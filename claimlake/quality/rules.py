"""Row-level data quality rules shared by profiling, quarantine and streaming.

Every rule evaluates to true or false, never null: a missing value cannot be shown to be invalid,
and a null predicate would drop the row from both sides of a valid/invalid split.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, count_if, greatest, lit

from claimlake.functions.text import is_blank, concat_true_condition_names

MISSING_DIAGNOSIS = "missing_diagnosis_code"
NEGATIVE_PAYMENT = "negative_paid_amount"
INVALID_DISCHARGE = "invalid_discharge_date"
DUPLICATE_ROWS = "duplicate_claim_rows"
DUPLICATE_IDS = "duplicate_claim_ids"
UNKNOWN_PATIENT = "unknown_patient_id"
UNKNOWN_PROVIDER = "unknown_provider_id"


def quarantine_rules() -> dict[str, Column]:
    """Return the rules that mark a claim unsafe for analysis, evaluated on unrounded amounts."""
    discharged_before_service = col("discharge_date") < col("service_date")
    return {
        NEGATIVE_PAYMENT: coalesce(col("paid_amount") < 0, lit(False)),
        INVALID_DISCHARGE: coalesce(discharged_before_service, lit(False)),
    }


def defect_rules() -> dict[str, Column]:
    """Return the defect rules that can be evaluated on a single raw row."""
    return {MISSING_DIAGNOSIS: col("diagnosis_code").isNull(), **quarantine_rules()}


def defect_counts() -> list[Column]:
    """Return aggregate expressions counting the rows with each defect, aliased by rule name."""
    return [
        count_if(condition).alias(name) for name, condition in defect_rules().items()
    ]


def is_invalid() -> Column:
    """Return whether the row violates any quarantine rule."""
    return greatest(*quarantine_rules().values())


def is_defective() -> Column:
    """Return whether the row has any defect, including those fixed by cleaning."""
    return greatest(*defect_rules().values())


def quarantine_reason(separator: str = ";") -> Column:
    """Concatenate the names of the violated quarantine rules; null for a valid row."""
    return concat_true_condition_names(quarantine_rules(), separator)


def needs_diagnosis_imputation() -> Column:
    """Return whether the diagnosis code is null or blank. The profile check counts only nulls."""
    return coalesce(is_blank(col("diagnosis_code")), lit(True))

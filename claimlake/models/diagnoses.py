"""Impute diagnosis codes for claims that are missing one.

The model is naive Bayes with two features, the patient's claim history and the procedure:

    score(code) = (patient count + a * prior) * (procedure count + b * prior) / prior

where ``prior`` is the code's share of all training claims. Among codes absent from the patient's
history, the procedure's top code always scores highest. Candidates are therefore limited to that
code and the patient's own codes, which avoids scoring the full code list for every claim.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, when, zeroifnull

from claimlake.operators.dedup import first_per_key
from claimlake.operators.joins import broadcast_if_small, lookup, union_by_name
from claimlake.silver.cleaning import UNKNOWN_CODE
from claimlake.workspace import materialize

# Smoothing terms a and b in the score: the weight of the prior, in claims, for each feature.
_PATIENT_SMOOTHING = 5.0
_PROCEDURE_SMOOTHING = 30.0

_FEATURE_COLUMNS = ["patient_id", "procedure_code"]


def predict_codes(train_df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Predict the most likely ``code`` for each distinct (patient, procedure) in ``target_df``."""
    total_count = train_df.agg(count("*")).scalar()
    priors_df = broadcast_if_small(
        train_df.groupBy("code").count().withColumn("share", col("count") / total_count)
    )
    patient_counts_df = train_df.groupBy("patient_id", "code").agg(
        count("*").alias("for_patient")
    )
    procedure_counts_df = broadcast_if_small(
        train_df.groupBy("procedure_code", "code").agg(
            count("*").alias("for_procedure")
        )
    )
    prior = col("share")
    patient_support = zeroifnull("for_patient") + _PATIENT_SMOOTHING * prior
    procedure_support = zeroifnull("for_procedure") + _PROCEDURE_SMOOTHING * prior

    most_frequent_code = (
        priors_df.orderBy(prior.desc(), "code").limit(1).select("code").scalar()
    )
    top_codes_df = first_per_key(
        lookup(procedure_counts_df, priors_df, ["code"], "inner"),
        ["procedure_code"],
        [-procedure_support, col("code")],
    ).select("procedure_code", "code")
    target_df = target_df.select(*_FEATURE_COLUMNS).distinct()
    candidates_df = union_by_name(
        [
            lookup(target_df, patient_counts_df, ["patient_id"], "inner"),
            lookup(target_df, top_codes_df, ["procedure_code"]).withColumn(
                "code", coalesce("code", most_frequent_code)
            ),
        ]
    )
    scored_df = (
        lookup(candidates_df, priors_df, ["code"], "inner")
        .transform(lookup, procedure_counts_df, ["procedure_code", "code"])
        .withColumn("score", patient_support * procedure_support / prior)
    )
    return first_per_key(
        scored_df, _FEATURE_COLUMNS, [-col("score"), col("code")]
    ).select(*_FEATURE_COLUMNS, "code")


def suggest_diagnoses(
    claims: DataFrame, codes: DataFrame, test_suffix: str = "0"
) -> DataFrame:
    """Suggest a valid code for each claim with an unknown diagnosis and for each test claim.

    Test claims have a code listed in ``codes`` and an id ending in ``test_suffix``. They are held
    out from training, so comparing ``suggested_code`` with ``actual_code`` measures accuracy.
    """
    valid_codes_df = codes.select("diagnosis_code", lit(True).alias("listed"))
    has_valid_code = col("listed").isNotNull()
    is_test = has_valid_code & col("claim_id").endswith(test_suffix)
    needs_prediction = is_test | (col("diagnosis_code") == UNKNOWN_CODE)
    # A claim with a null patient_id has no history, so give it a unique surrogate patient key.
    patient_key = coalesce("patient_id", concat(lit("claim "), "claim_id"))
    examples_df = materialize(
        lookup(claims, valid_codes_df, ["diagnosis_code"])
        .filter(has_valid_code | needs_prediction)
        .select(
            "claim_id",
            patient_key.alias("patient_id"),
            coalesce("procedure_code", lit("")).alias("procedure_code"),
            "diagnosis_code",
            is_test.alias("is_test"),
            needs_prediction.alias("is_wanted"),
        )
    )
    train_df = examples_df.filter(~col("is_wanted")).withColumnRenamed(
        "diagnosis_code", "code"
    )
    target_df = examples_df.filter("is_wanted")
    return lookup(
        target_df, predict_codes(train_df, target_df), _FEATURE_COLUMNS
    ).select(
        "claim_id",
        "is_test",
        when(col("is_test"), col("diagnosis_code")).alias("actual_code"),
        col("code").alias("suggested_code"),
    )

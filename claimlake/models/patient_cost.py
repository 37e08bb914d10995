"""Models of expected patient cost and the probability of becoming high-cost."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, log, log1p, right, when

from claimlake.functions.dates import age_by_days
from claimlake.functions.money import total
from claimlake.functions.numbers import is_finite
from claimlake.gold.kpis import flag_high_cost, patient_totals
from claimlake.models.regression import fit_least_squares, fit_logistic
from claimlake.silver.cleaning import is_inpatient
from claimlake.workspace import materialize

# Imputed when a patient's age is missing. A missing risk score is imputed as 1, the baseline.
_TYPICAL_AGE = 75


def expected_cost(claims: DataFrame, patients: DataFrame, as_of: date) -> DataFrame:
    """Regress total paid amount on risk score and age, and flag members above the fitted value."""
    paid = col("total_paid_amount")
    expected = col("expected_paid_amount")
    members_df = materialize(
        patients.filter(col("date_of_birth").isNotNull() & is_finite("risk_score"))
        .join(patient_totals(claims), "patient_id", "left")
        .select(
            "patient_id",
            coalesce(paid, lit(0)).cast("double").alias("total_paid_amount"),
            "risk_score",
            age_by_days(col("date_of_birth"), as_of).alias("age"),
        )
    )
    fitted = fit_least_squares(members_df, [col("risk_score"), col("age")], paid)
    return members_df.select(
        "patient_id", paid, fitted.alias("expected_paid_amount")
    ).withColumn("above_expected", paid - expected > 0.01)


def high_cost_forecast(
    claims: DataFrame,
    patients: DataFrame,
    year: int,
    test_suffixes: Sequence[str] = ("0", "5"),
) -> DataFrame:
    """Predict the probability that each patient with claims in ``year`` is high-cost the next year.

    The following year supplies only the label, never a feature. Patients whose id ends in one of
    ``test_suffixes`` are scored but held out from training, so they can be used for evaluation.
    """
    is_feature_year = col("service_year") == year
    is_label_year = col("service_year") == year + 1
    history_aggs = {
        "claims": count_if(is_feature_year),
        "stays": count_if(is_feature_year & is_inpatient()),
        "last_quarter_claims": count_if(is_feature_year & (col("service_month") >= 10)),
        "paid": total(when(is_feature_year, col("paid_amount"))),
    }
    patient_stats_df = (
        claims.filter(is_feature_year | is_label_year)
        .dropna(subset=["patient_id"])
        .groupBy("patient_id")
        .agg(
            *(log1p(agg_expr).alias(name) for name, agg_expr in history_aggs.items()),
            total(when(is_label_year, col("paid_amount"))).alias("total_paid_amount"),
        )
        .filter(col("claims") > 0)
    )
    age = age_by_days(col("date_of_birth"), date(year, 12, 31))
    log_risk = when(is_finite("risk_score"), log("risk_score"))
    examples_df = materialize(
        flag_high_cost(patient_stats_df)
        .join(patients, "patient_id", "left")
        .select(
            "patient_id",
            right("patient_id", lit(1)).isin(*test_suffixes).alias("is_test"),
            col("high_cost_flag").alias("became_high_cost"),
            *history_aggs,
            coalesce(age - _TYPICAL_AGE, lit(0)).alias("age"),
            coalesce(log_risk, lit(0.0)).alias("risk"),
        )
    )
    features = [col(name) for name in (*history_aggs, "age", "risk")]
    probability = fit_logistic(
        examples_df.filter(~col("is_test")), features, col("became_high_cost")
    )
    return examples_df.select(
        "patient_id",
        "is_test",
        "became_high_cost",
        probability.alias("high_cost_probability"),
    )

"""Predict the probability of claim denial with multiplicative rating tables.

Each factor multiplies the baseline odds of denial by a relativity, which compares the observed
denials for a factor level with those predicted by the preceding factors. This suits claims data: it
takes one aggregation per factor regardless of the number of providers, unseen levels are neutral,
and the tables are interpretable by the people who act on the scores.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, datediff, floor, lit, when

from claimlake.functions.dates import utc_date
from claimlake.functions.numbers import sum_or_zero
from claimlake.models.features import hash_category
from claimlake.operators.joins import broadcast_if_small, lookup
from claimlake.workspace import materialize

# Ordered from coarsest to finest, so that a rare level falls back to its broader group.
BROAD_FACTORS = {
    "setting": ("claim_type", "place_of_service"),
    "payer": ("payer",),
    "lateness": ("quarters_late",),
    "specialty": ("specialty",),
    "procedure": ("procedure_code",),
}
FACTORS = BROAD_FACTORS | {"provider": ("provider_id",)}

# Pseudocount added to both outcomes of every level, which shrinks rare levels towards neutral.
_CREDIBILITY = 4.0


def _with_denial_probability(
    df: DataFrame, baseline_odds: float, rating_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add a ``denial_probability`` column computed from the rating tables."""
    odds = lit(baseline_odds)
    for factor, rating_df in rating_tables.items():
        df = lookup(df, rating_df, [factor])
        odds *= coalesce(f"{factor}_relativity", lit(1.0))
    return df.withColumn("denial_probability", odds / (1 + odds))


def _fit_rating_table(scored_df: DataFrame, factor: str) -> DataFrame:
    """Compute the odds ratio of observed to predicted denials for each level of ``factor``."""
    # Sum as fixed-point integers so the result is order-independent and exactly reproducible.
    predicted_micros = (col("denial_probability") * col("decided") * 1e6).cast("bigint")

    def smoothed_odds(denials: Column) -> Column:
        return (denials + _CREDIBILITY) / (F.sum("decided") - denials + _CREDIBILITY)

    relativity = smoothed_odds(F.sum("denied")) / smoothed_odds(
        F.sum(predicted_micros) / 1e6
    )
    return broadcast_if_small(
        scored_df.groupBy(factor).agg(relativity.alias(f"{factor}_relativity"))
    )


def denial_forecast(claims: DataFrame, providers: DataFrame, cutoff: date) -> DataFrame:
    """Train on decided claims with service dates before ``cutoff``; score later and pending claims.

    Features are limited to what is known at submission, which excludes status, allowed amount and
    paid amount. The broad factors are fitted on pre-aggregated counts, so only the final factor
    rescans the claims.
    """
    status = col("claim_status")
    days_late = datediff(utc_date(col("ingestion_timestamp_utc")), "service_date")
    examples_df = materialize(
        claims.filter(status.isin("paid", "denied", "pending"))
        .transform(
            lookup, providers.select("provider_id", "specialty"), ["provider_id"]
        )
        .withColumn("quarters_late", floor(days_late / 90))
        .select(
            "claim_id",
            when(status != "pending", status == "denied").alias("was_denied"),
            ((status == "pending") | (col("service_date") >= cutoff)).alias(
                "is_scored"
            ),
            *(
                hash_category(*columns).alias(factor)
                for factor, columns in FACTORS.items()
            ),
        )
    )
    train_df = examples_df.filter(~col("is_scored")).withColumns(
        {"decided": lit(1), "denied": col("was_denied").cast("int")}
    )
    outcome_aggs = [sum_or_zero(name).alias(name) for name in ("decided", "denied")]
    counts_df = materialize(train_df.groupBy(*BROAD_FACTORS).agg(*outcome_aggs))
    num_decided, num_denied = counts_df.agg(*outcome_aggs).first()
    baseline_odds = (num_denied + 1) / (num_decided - num_denied + 1)
    rating_tables = {}
    for factor in FACTORS:
        input_df = counts_df if factor in BROAD_FACTORS else train_df
        rating_tables[factor] = _fit_rating_table(
            _with_denial_probability(input_df, baseline_odds, rating_tables), factor
        )
    scored_df = _with_denial_probability(
        examples_df.filter("is_scored"), baseline_odds, rating_tables
    )
    return scored_df.select("claim_id", "was_denied", "denial_probability")

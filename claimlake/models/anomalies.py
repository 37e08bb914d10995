"""Anomaly scoring for claims, used to prioritise payments for review.

Each feature of a claim is scored against the claim's peer group as a log-likelihood ratio: how much
less likely its value is than the most typical one. The feature scores sum to the overall score, and
the highest-scoring feature is reported as the reason. Null values score zero.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    log,
    log1p,
    rint,
    stddev_pop,
    struct,
    when,
)

from claimlake.functions.numbers import is_finite, ratio
from claimlake.models.features import hash_category
from claimlake.operators.joins import broadcast_if_small, lookup
from claimlake.quality.registers import Registers
from claimlake.workspace import materialize, run_concurrently


class AnomalyFeature(NamedTuple):
    """A column to score and the columns that define its peer group."""

    column: str
    peers: tuple[str, ...]


# Categorical features, where rare values are anomalous.
RARITY_FEATURES = {
    "procedure_for_specialty": AnomalyFeature(
        "procedure_code", ("specialty", "claim_type")
    ),
    "diagnosis_for_procedure": AnomalyFeature("diagnosis_code", ("procedure_code",)),
    "place_for_claim_type": AnomalyFeature("place_of_service", ("claim_type",)),
}

# Numeric features, where only high values are anomalous. A low charge is no risk to the payer.
EXCESS_FEATURES = {
    "billed_for_procedure": AnomalyFeature(
        "log_billed", ("claim_type", "procedure_code")
    ),
    "billed_for_provider": AnomalyFeature("log_billed", ("claim_type", "provider_id")),
    "paid_share_for_payer": AnomalyFeature("paid_share", ("payer", "claim_status")),
    "stay_for_patient_risk": AnomalyFeature(
        "log_stay", ("procedure_code", "risk_band")
    ),
}

# Floor on the standard deviation, so a near-constant peer group cannot inflate tiny differences.
_MIN_STDDEV = 0.05
# Numeric features use a Student's t-distribution, whose heavy tails stop one feature dominating.
_DEGREES_OF_FREEDOM = 6


def _build_features(claims: DataFrame, reference_tables: Registers) -> DataFrame:
    """Build a ``<feature>`` value column and a ``<feature>_peers`` group key for each feature."""
    risk_score = when(is_finite("risk_score"), col("risk_score"))
    enriched_df = (
        lookup(
            claims,
            reference_tables.providers.select("provider_id", "specialty"),
            ["provider_id"],
        )
        .transform(
            lookup,
            reference_tables.patients.select("patient_id", "risk_score"),
            ["patient_id"],
        )
        .withColumns(
            {
                "log_billed": log1p("billed_amount"),
                "log_stay": log1p("length_of_stay_days"),
                "paid_share": log1p(ratio("paid_amount", "billed_amount")),
                "risk_band": rint(risk_score * 2),
            }
        )
    )
    feature_cols = {}
    for name, (column, peer_cols) in (RARITY_FEATURES | EXCESS_FEATURES).items():
        hashed_value = when(col(column).isNotNull(), hash_category(column))
        feature_cols[f"{name}_peers"] = hash_category(*peer_cols)
        feature_cols[name] = hashed_value if name in RARITY_FEATURES else col(column)
    passthrough_cols = ("claim_id", "patient_id", "provider_id", "paid_amount")
    return enriched_df.withColumns(feature_cols).select(
        *passthrough_cols, *feature_cols
    )


def _rarity(claims: DataFrame, name: str) -> tuple[DataFrame, list[str], Column]:
    join_keys = [f"{name}_peers", name]
    counts_df = claims.dropna(subset=[name]).groupBy(*join_keys).count()
    max_counts_df = counts_df.groupBy(join_keys[0]).agg(
        F.max("count").alias("commonest")
    )
    rarity_df = lookup(counts_df, max_counts_df, join_keys[:1]).select(
        *join_keys, log(col("commonest") / col("count")).alias(f"{name}_rarity")
    )
    return broadcast_if_small(rarity_df), join_keys, col(f"{name}_rarity")


def _score_excess(claims: DataFrame, name: str) -> tuple[DataFrame, list[str], Column]:
    join_keys = [f"{name}_peers"]
    peer_stats_df = claims.groupBy(*join_keys).agg(
        F.round(avg(name), 6).alias(f"{name}_mean"),
        F.round(stddev_pop(name), 6).alias(f"{name}_deviation"),
    )
    excess = greatest(col(name) - col(f"{name}_mean"), lit(0.0))
    z = excess / greatest(f"{name}_deviation", lit(_MIN_STDDEV))
    score = (_DEGREES_OF_FREEDOM + 1) / 2 * log1p(z * z / _DEGREES_OF_FREEDOM)
    return broadcast_if_small(peer_stats_df), join_keys, score


def score_claims(claims: DataFrame, reference_tables: Registers) -> DataFrame:
    """Return each claim's per-feature scores, total ``unusual_score`` and ``main_reason``."""
    features_df = materialize(_build_features(claims, reference_tables))
    scorers = dict.fromkeys(RARITY_FEATURES, _rarity) | dict.fromkeys(
        EXCESS_FEATURES, _score_excess
    )
    fit_results = run_concurrently(
        claims.sparkSession,
        *(partial(scorer, features_df, name) for name, scorer in scorers.items()),
    )
    feature_scores = {}
    for name, (peer_stats_df, join_keys, score) in zip(scorers, fit_results):
        features_df = lookup(features_df, peer_stats_df, join_keys)
        feature_scores[name] = coalesce(score, lit(0.0))
    total_score = sum(map(col, feature_scores))
    top_feature = greatest(
        *(
            struct(col(name).alias("size"), lit(name).alias("name"))
            for name in feature_scores
        )
    )
    return features_df.withColumns(feature_scores).select(
        "claim_id",
        "patient_id",
        "provider_id",
        "paid_amount",
        total_score.alias("unusual_score"),
        when(total_score > 0, top_feature["name"]).alias("main_reason"),
        *feature_scores,
    )

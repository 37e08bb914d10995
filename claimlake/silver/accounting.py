"""Reconciliation checks that every raw row is published, quarantined or dropped as a duplicate."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from claimlake.functions.money import to_money, total
from claimlake.functions.numbers import sum_or_zero
from claimlake.operators.counting import row_counts
from claimlake.operators.joins import cross_join_summaries, union_by_name
from claimlake.operators.key_filter import BloomKeyFilter
from claimlake.quality import rules
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import (
    UNKNOWN_CODE,
    arrival_order,
    deduplicate_keep_earliest,
)


def compute_cleaning_counts(
    claims: DataFrame, deduplicated: DataFrame, reference_tables: Registers
) -> DataFrame:
    """Compute per-batch cleaning metrics from raw ``claims`` and their ``deduplicated`` rows.

    Only valid claims are checked against the reference tables, since only they are published.
    """
    is_valid = ~rules.is_invalid()
    conditions = {
        "kept": lit(True),
        "valid": is_valid,
        "imputed": is_valid & rules.needs_diagnosis_imputation(),
    }
    partial_counts = [
        claims.groupBy("batch_id").agg(count("*").alias("received")),
        reference_tables.tally(deduplicated, ["batch_id"], conditions, checked="valid"),
    ]
    return (
        union_by_name(partial_counts)
        .groupBy("batch_id")
        .agg(
            sum_or_zero("received").alias("input_claim_rows"),
            (sum_or_zero("received") - sum_or_zero("kept")).alias(
                "duplicate_claim_rows_removed"
            ),
            (sum_or_zero("kept") - sum_or_zero("valid")).alias(
                "invalid_claim_rows_quarantined"
            ),
            sum_or_zero("valid").alias("valid_claim_rows"),
            sum_or_zero("imputed").alias("missing_diagnosis_imputed"),
            sum_or_zero(rules.UNKNOWN_PATIENT).alias("unknown_patient_count"),
            sum_or_zero(rules.UNKNOWN_PROVIDER).alias("unknown_provider_count"),
        )
    )


def reconcile_stored_tables(
    bronze: DataFrame,
    silver: DataFrame,
    quarantine: DataFrame,
    duplicate_filter: BloomKeyFilter | None = None,
) -> DataFrame:
    """Return a single row reconciling the ``bronze`` row count with its downstream tables.

    Silver does not distinguish an imputed diagnosis from one submitted as unknown, so imputations
    are identified from Bronze. Only claims that are duplicated or lack a code are shuffled. Pass
    ``duplicate_filter`` to reuse an existing Bloom filter of duplicate claim IDs.
    """
    possible_duplicates, unique_claims = (
        duplicate_filter or BloomKeyFilter.of_repeats(bronze, ["claim_id"])
    ).split(bronze)
    candidates = possible_duplicates.unionByName(
        unique_claims.filter(rules.needs_diagnosis_imputation())
    )
    claim_stats = candidates.groupBy("claim_id").agg(
        count("*").alias("copies"),
        min_by(rules.needs_diagnosis_imputation(), struct(*arrival_order())).alias(
            "lacked_code"
        ),
    )
    unknown_code_counts = (
        silver.filter(col("diagnosis_code") == UNKNOWN_CODE).groupBy("claim_id").count()
    )
    imputed_count = when(col("lacked_code"), col("count"))
    cleaning_counts = claim_stats.join(unknown_code_counts, "claim_id", "left").agg(
        sum_or_zero(col("copies") - 1).alias("duplicate_claim_rows_removed"),
        sum_or_zero(imputed_count).alias("missing_diagnosis_imputed"),
    )
    output_tables = {
        "invalid_claim_rows_quarantined": quarantine,
        "silver_claim_rows_published": silver,
    }
    outcome_columns = ["duplicate_claim_rows_removed", *output_tables]
    table_counts = row_counts({"input_claim_rows": bronze, **output_tables})
    return cross_join_summaries(cleaning_counts, table_counts).select(
        "input_claim_rows",
        *outcome_columns,
        (sum(map(col, outcome_columns)) == col("input_claim_rows")).alias(
            "rows_balance"
        ),
        "missing_diagnosis_imputed",
    )


def summarize_row_outcomes(claims: DataFrame) -> DataFrame:
    """Aggregate row counts and amounts by batch and outcome, deduplicating across all batches.

    Duplicate rows are never materialized. Their totals are the batch's raw totals minus its
    deduplicated totals, so the duplicates of a claim need not be shuffled to a single task.
    """
    measures = {
        "claim_rows": count("*"),
        "total_billed_amount": total(to_money(col("billed_amount"))),
        "total_paid_amount": total(to_money(col("paid_amount"))),
    }
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    duplicate_outcome = lit("duplicate")
    validation_outcome = when(rules.is_invalid(), "quarantined").otherwise("published")
    raw_totals = (
        claims.groupBy("batch_id")
        .agg(*aggregates)
        .withColumn("postings", create_map(duplicate_outcome, lit(1)))
    )
    deduplicated_totals = (
        deduplicate_keep_earliest(claims)
        .groupBy("batch_id", validation_outcome.alias("verdict"))
        .agg(*aggregates)
        .withColumn(
            "postings", create_map(duplicate_outcome, lit(-1), "verdict", lit(1))
        )
    )
    return (
        union_by_name([raw_totals, deduplicated_totals])
        .select("batch_id", *measures, explode("postings").alias("outcome", "sign"))
        .groupBy("batch_id", "outcome")
        .agg(*(F.sum(col(name) * col("sign")).alias(name) for name in measures))
        .filter(col("claim_rows") > 0)
    )

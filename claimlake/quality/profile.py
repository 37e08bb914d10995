"""Raw batch profiling, reconciliation against source-declared counts, and the quality gate."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_arrays,
    map_from_entries,
    sqrt,
    struct,
    try_element_at,
    when,
)

from claimlake.functions.numbers import ratio, sum_or_zero
from claimlake.functions.text import title
from claimlake.operators.dedup import find_duplicate_candidates
from claimlake.operators.joins import lookup, union_by_name
from claimlake.operators.key_filter import BloomKeyFilter
from claimlake.quality import rules
from claimlake.quality.registers import Registers
from claimlake.schemas import CLAIMS

PROFILE_CHECKS = (
    rules.MISSING_DIAGNOSIS,
    rules.NEGATIVE_PAYMENT,
    rules.INVALID_DISCHARGE,
    rules.DUPLICATE_ROWS,
    rules.UNKNOWN_PATIENT,
    rules.UNKNOWN_PROVIDER,
)

# Rows that match on these columns are exact duplicates, regardless of their position in the file.
ROW_IDENTITY_COLUMNS = [name for name in CLAIMS.names if name != "source_position"]


def _count_duplicates(
    claims: DataFrame, keys: Sequence[str], count_column: str
) -> DataFrame:
    return (
        claims.groupBy(*keys)
        .agg((count("*") - 1).alias(count_column))
        .filter(col(count_column) > 0)
    )


def duplicate_rows(claims: DataFrame) -> DataFrame:
    """Return each row that has exact duplicates, with their count as ``duplicate_claim_rows``.

    Full rows are compared only for claim IDs that appear more than once in a file.
    """
    candidates = find_duplicate_candidates(claims, ["claim_id", "source_file_name"])
    return _count_duplicates(candidates, ROW_IDENTITY_COLUMNS, rules.DUPLICATE_ROWS)


def count_quality_issues(
    claims: DataFrame,
    reference_tables: Registers,
    by: Sequence[str] = (),
    repeats: BloomKeyFilter | None = None,
) -> DataFrame:
    """Count all rows (``claim_rows``) and the rows failing each profile check, grouped by ``by``.

    ``repeats`` is an optional Bloom filter of duplicated claim IDs that prunes the duplicate check.
    """
    candidates = repeats.passing(claims) if repeats else claims
    conditions = {"claim_rows": lit(True), **rules.defect_rules()}
    partial_counts = [
        reference_tables.tally(claims, by, conditions, checked="claim_rows"),
        duplicate_rows(candidates).select(*by, rules.DUPLICATE_ROWS),
    ]
    counts = (sum_or_zero(name).alias(name) for name in ("claim_rows", *PROFILE_CHECKS))
    return union_by_name(partial_counts).groupBy(*by).agg(*counts)


def issue_counts_map() -> Column:
    """Combine the check columns from ``count_quality_issues`` into a single map column."""
    return map_from_arrays(lit(list(PROFILE_CHECKS)), array(*PROFILE_CHECKS))


def reconcile_issue_counts(declared: DataFrame, observed: DataFrame) -> DataFrame:
    """Compare declared and observed issue counts per batch. An unknown check never matches."""
    check_name = col("quality_check")
    observed_count = coalesce(try_element_at(issue_counts_map(), check_name), lit(0))
    return (
        lookup(declared, observed, ["batch_id"])
        .select(
            *declared.columns,
            when(check_name.isin(*PROFILE_CHECKS), observed_count).alias("observed"),
        )
        .withColumn("matches_expected", col("expected") == col("observed"))
        .fillna(False, ["matches_expected"])
    )


def apply_quality_gate(observed: DataFrame, declared: DataFrame) -> DataFrame:
    """Add ``reconciliation`` and ``quality_gate_passed`` to each batch's observed counts.

    Defects alone do not fail a batch, since cleaning handles them. A batch fails when a claim
    references an unknown patient or provider, or when declared and observed counts differ, which
    means rows were lost or modified in transit. An unrecognized check is reported with a null
    observed count and included in ``unknown_check_count``.
    """
    check_result = struct("expected", "observed", "matches_expected")
    per_batch = (
        reconcile_issue_counts(declared, observed)
        .groupBy("batch_id")
        .agg(
            collect_list(struct("quality_check", check_result)).alias("outcomes"),
            count_if(col("observed").isNull()).alias("unknown_check_count"),
            bool_and("matches_expected").alias("reconciled"),
        )
    )
    all_ids_known = (col(rules.UNKNOWN_PATIENT) == 0) & (
        col(rules.UNKNOWN_PROVIDER) == 0
    )
    return observed.join(per_batch, "batch_id", "left").select(
        *observed.columns,
        map_from_entries(coalesce("outcomes", array())).alias("reconciliation"),
        coalesce("unknown_check_count", lit(0)).alias("unknown_check_count"),
        (all_ids_known & coalesce("reconciled", lit(True))).alias(
            "quality_gate_passed"
        ),
    )


def unpivot_checks(counts: DataFrame) -> DataFrame:
    """Unpivot a row with one count column per check into one labelled row per check."""
    return counts.unpivot([], counts.columns, "quality_check", "observed_count").select(
        "quality_check",
        title(col("quality_check")).alias("check_label"),
        "observed_count",
    )


def build_check_table(
    claims: DataFrame,
    reference_tables: Registers,
    repeats: BloomKeyFilter | None = None,
) -> DataFrame:
    """Count profile check failures and duplicate claim IDs across all of ``claims``.

    For ``repeats``, see ``count_quality_issues``.
    """
    candidates = repeats.passing(claims) if repeats else claims
    partial_counts = [
        count_quality_issues(claims, reference_tables, repeats=repeats),
        _count_duplicates(candidates, ["claim_id"], rules.DUPLICATE_IDS),
    ]
    counts = (
        sum_or_zero(name).alias(name) for name in (*PROFILE_CHECKS, rules.DUPLICATE_IDS)
    )
    return unpivot_checks(union_by_name(partial_counts).agg(*counts))


def detect_defect_drift(
    claims: DataFrame, baseline_batches: int = 6, z_threshold: float = 3.0
) -> DataFrame:
    """Z-test each batch's defect rates against the pooled rates of the preceding batches."""
    baseline_window = (
        Window.partitionBy("quality_check")
        .orderBy("batch_id")
        .rowsBetween(-baseline_batches, -1)
    )
    pooled_rate = ratio(
        F.sum("defect_rows").over(baseline_window),
        F.sum("claim_rows").over(baseline_window),
    )
    baseline = col("baseline_rate")
    standard_error = sqrt(baseline * (1 - baseline) / col("claim_rows"))
    return (
        claims.groupBy("batch_id")
        .agg(count("*").alias("claim_rows"), *rules.defect_counts())
        .unpivot(["batch_id", "claim_rows"], None, "quality_check", "defect_rows")
        .select(
            "batch_id",
            "quality_check",
            "claim_rows",
            "defect_rows",
            ratio("defect_rows", "claim_rows").alias("defect_rate"),
            pooled_rate.alias("baseline_rate"),
        )
        .withColumn("z_score", ratio(col("defect_rate") - baseline, standard_error))
        .withColumn("drifted", coalesce(F.abs("z_score") > z_threshold, lit(False)))
    )

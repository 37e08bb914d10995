"""Samples and test batches derived from a directory of raw tables.

Batches are written under ``output_dir``, which defaults to a scratch directory on shared storage.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from claimlake.defaults import REPORTING_DATE, SEED, now
from claimlake.functions.money import cast_decimals_to_double
from claimlake.functions.numbers import sum_or_zero
from claimlake.operators.counting import row_counts
from claimlake.operators.joins import cross_join_summaries
from claimlake.operators.sampling import sample_exact
from claimlake.quality import rules
from claimlake.quality.profile import duplicate_rows, count_quality_issues
from claimlake.quality.registers import Registers
from claimlake.schemas import CLAIMS, RAW_TABLES
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.raw import read_table
from claimlake.synthetic.defects import inject_defects, write_test_batch
from claimlake.synthetic.generator import SyntheticBatch
from claimlake.workspace import bounded_tasks, cached, materialize, scratch_folder


def _compare_with_expected(
    observed_df: DataFrame,
    expected: Mapping[str, int],
    label_col: str,
    *extra_cols: str
) -> DataFrame:
    """Unpivot the single-row ``observed_df`` into one expected/observed row per expected count."""
    comparisons = (
        struct(
            lit(name).alias(label_col),
            lit(expected_count).cast("bigint").alias("expected"),
            col(name).alias("observed"),
        )
        for name, expected_count in expected.items()
    )
    return observed_df.select(inline(array(*comparisons)), *extra_cols)


def exact_claim_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.015, seed: int = SEED
) -> DataFrame:
    """Return a reproducible random sample of exactly the fraction ``rate`` of the clean claims."""
    columns = (
        "claim_id",
        "patient_id",
        "provider_id",
        "batch_id",
        "claim_type",
        "paid_amount",
    )
    claims_df = materialize(read_clean_claims(spark, data_dir).select(*columns))
    return cast_decimals_to_double(sample_exact(claims_df, "claim_id", rate, seed))

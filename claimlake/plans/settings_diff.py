"""Preview how a change to the run settings would affect the stored tables before adopting it."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from claimlake.gold.kpis import DIAGNOSIS_KEYS, MONTH_KEYS, GoldTables
from claimlake.operators.differences import diff_tables
from claimlake.operators.joins import union_by_name
from claimlake.plans.stages import RunSettings
from claimlake.quality.registers import Registers
from claimlake.silver.cleaning import (
    deduplicate_keep_earliest,
    filter_claims_with_invalid_copy,
)
from claimlake.sources import files
from claimlake.sources.parquet import save_parquet
from claimlake.workspace import (
    bounded_tasks,
    materialize,
    materialize_as_parquet,
    run_concurrently,
)

TABLE_KEYS = {
    "silver_claims": ("claim_id",),
    "quarantine_claims": ("claim_id",),
    "monthly_cost_utilization": MONTH_KEYS,
    "provider_performance": ("provider_id",),
    "diagnosis_cost_utilization": DIAGNOSIS_KEYS,
    "patient_utilization": ("patient_id",),
}
_RUN_TIMESTAMP_COLUMNS = (
    "silver_processed_at_utc",
    "quarantined_at_utc",
    "gold_published_at_utc",
)


def build_tables(
    kept: DataFrame,
    suspects: DataFrame,
    registers: Registers,
    row_count: int,
    folder: str,
    run: RunSettings,
) -> dict[str, DataFrame]:
    """Write the Silver, quarantine and Gold tables for all batches combined to a new ``folder``.

    ``kept`` holds the deduplicated claims (earliest record per claim), and ``suspects`` the subset
    that are quarantine candidates. Neither depends on the settings, so builds can share them.
    ``row_count`` is the number of raw claims before deduplication.
    """

    def save_table(name: str, df: DataFrame) -> DataFrame:
        return save_parquet(df, folder, name)

    silver, quarantine = run_concurrently(
        kept.sparkSession,
        lambda: save_table("silver_claims", run.silver_claims(kept)),
        lambda: save_table("quarantine_claims", run.quarantine_claims(suspects)),
    )
    gold = run.publish_gold(silver, registers, save_table, row_count=row_count)
    return {"silver_claims": silver, "quarantine_claims": quarantine, **gold._asdict()}


def compare_settings(
    raw_tables: Mapping[str, DataFrame],
    folder: str,
    before: RunSettings,
    after: RunSettings,
) -> DataFrame:
    """Build the tables separately with each configuration and return the diff by ``table_name``."""
    claims = raw_tables["claims"]
    reference_tables = Registers(raw_tables["patients"], raw_tables["providers"])
    spark = claims.sparkSession
    row_count = claims.count()
    with bounded_tasks(spark, row_count):
        deduplicated, quarantine_candidates = run_concurrently(
            spark,
            lambda: deduplicate_keep_earliest(claims, in_place=True, reused=True),
            lambda: materialize_as_parquet(
                deduplicate_keep_earliest(filter_claims_with_invalid_copy(claims))
            ),
        )
        build = partial(
            build_tables,
            deduplicated,
            quarantine_candidates,
            reference_tables,
            row_count,
        )
        old_tables, new_tables = run_concurrently(
            spark,
            partial(build, files.join(folder, "before"), before),
            partial(build, files.join(folder, "after"), after),
        )
        # Skip prefiltering for Gold: its tables are small and narrow, and a setting that affects
        # them tends to change most rows.
        differences = union_by_name(
            diff_tables(
                old_tables[name].drop(*_RUN_TIMESTAMP_COLUMNS),
                new_tables[name],
                keys,
                sift=name not in GoldTables._fields,
            ).select(lit(name).alias("table_name"), "*")
            for name, keys in TABLE_KEYS.items()
        )
        return materialize(differences)

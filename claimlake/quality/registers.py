"""Referential integrity checks of claims against the patient and provider reference tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, lit, posexplode, when

from claimlake.functions.numbers import sum_or_zero
from claimlake.operators.joins import lookup, union_by_name
from claimlake.quality.rules import UNKNOWN_PATIENT, UNKNOWN_PROVIDER


@dataclass(frozen=True)
class Registers:
    """The patient and provider reference tables. A null ID never matches either table.

    By default they apply to all claims. With ``scope`` set to ``("batch_id",)``, each batch's
    claims are joined only to the reference rows from the same batch.
    """

    patients: DataFrame
    providers: DataFrame
    scope: tuple[str, ...] = ()

    def _known_ids(self) -> dict[str, DataFrame]:
        return {
            UNKNOWN_PATIENT: self.patients.select(*self.scope, "patient_id"),
            UNKNOWN_PROVIDER: self.providers.select(*self.scope, "provider_id"),
        }

    def flag_unknown(self, claims: DataFrame) -> DataFrame:
        """Add the flags ``unknown_patient_id`` and ``unknown_provider_id`` to every row."""
        for check, ids in self._known_ids().items():
            known_ids = ids.distinct().withColumn(check, lit(False))
            claims = lookup(claims, known_ids, ids.columns).fillna(True, [check])
        return claims

    def tally(
        self,
        claims: DataFrame,
        by: Sequence[str],
        conditions: Mapping[str, Column],
        checked: str,
    ) -> DataFrame:
        """Count rows matching each of ``conditions`` and rows with unknown IDs, grouped by ``by``.

        Unknown IDs are counted only in rows matching the condition named by ``checked``. Claims are
        scanned once and pre-aggregated by ID before the join, so only distinct IDs are shuffled.
        """
        ids_by_check = self._known_ids()
        table_index = col("register")
        known_ids = union_by_name(
            ids.toDF(*self.scope, "id").withColumn("register", lit(i))
            for i, ids in enumerate(ids_by_check.values())
        )
        group_keys = list(dict.fromkeys([*by, *self.scope]))
        exploded_ids = posexplode(
            array(*(ids.columns[-1] for ids in ids_by_check.values()))
        )
        counts_per_id = (
            claims.select(
                "*",
                *(
                    condition.alias(f"_{name}")
                    for name, condition in conditions.items()
                ),
            )
            .select("*", exploded_ids.alias("register", "id"))
            .groupBy(*group_keys, "register", "id")
            .agg(*(count_if(f"_{name}").alias(name) for name in conditions))
            .join(
                known_ids.distinct().withColumn("listed", lit(True)),
                known_ids.columns,
                "left",
            )
        )
        unmatched_count = when(col("listed").isNull(), col(checked))
        return counts_per_id.groupBy(*by).agg(
            *(
                sum_or_zero(when(table_index == 0, col(name))).alias(name)
                for name in conditions
            ),
            *(
                sum_or_zero(when(table_index == i, unmatched_count)).alias(check)
                for i, check in enumerate(ids_by_check)
            ),
        )


def find_orphan_claims(claims: DataFrame, reference_tables: Registers) -> DataFrame:
    """Return raw rows with an unknown patient or provider, grouping and counting identical rows."""
    return (
        reference_tables.flag_unknown(claims)
        .filter(col(UNKNOWN_PATIENT) | col(UNKNOWN_PROVIDER))
        .groupBy(
            "source_position",
            "claim_id",
            "batch_id",
            "patient_id",
            "provider_id",
            col(UNKNOWN_PATIENT).alias("unknown_patient"),
            col(UNKNOWN_PROVIDER).alias("unknown_provider"),
        )
        .agg(count("*").alias("row_count"))
    )

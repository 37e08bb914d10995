"""Cost cube with exact distinct patient counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, grouping_id, lag, row_number

from claimlake.gold.kpis import measure_columns
from claimlake.operators.joins import lookup
from claimlake.quality.registers import Registers

DIMENSIONS = ("service_year", "state", "specialty", "claim_type")

# Every subset of the dimensions that can vary within a patient is a prefix of one of these orders.
_DIMENSION_SORT_ORDERS = (
    ("service_year", "specialty", "claim_type"),
    ("specialty", "claim_type"),
    ("claim_type", "service_year"),
)


def _first_patient_row_flags() -> dict[frozenset[str], Column]:
    """Map each dimension subset to a flag that is true for a patient's first row in each group."""
    flags = {}
    for sort_order in _DIMENSION_SORT_ORDERS:
        patient_window = Window.partitionBy("patient_id").orderBy(*sort_order)
        is_first = row_number().over(patient_window) == 1
        flags[frozenset()] = is_first
        for prefix_length, name in enumerate(sort_order, 1):
            is_first |= ~col(name).eqNullSafe(lag(name).over(patient_window))
            flags[frozenset(sort_order[:prefix_length])] = is_first
    return flags


def cost_cube(claims: DataFrame, reference_tables: Registers) -> DataFrame:
    """Cube claim counts, exact patient counts and amounts by year, state, specialty and claim type.

    ``grouping_level`` is a bitmask of the rolled-up dimensions: 8, 4, 2 and 1, in that order.

    A cube with a distinct count would shuffle every row sixteen times. Instead, claims are
    pre-aggregated per patient at the finest grain, and one of those rows is flagged for each
    coarser cell the patient belongs to. The flags are additive, so only the few finest-grain cells
    need to be expanded. The window functions see at most one row per patient and cell, regardless
    of how many claims the patient has.
    """
    measures = ("claim_count", "total_billed_amount", "total_paid_amount")
    flags = _first_patient_row_flags()
    flag_names = {subset: f"mark_{i}" for i, subset in enumerate(flags)}

    def get_flag_name(level: int) -> str:
        grouped_dims = {
            name for name, bit in zip(DIMENSIONS, (8, 4, 2, 1)) if not level & bit
        }
        return flag_names[frozenset(grouped_dims - {"state"})]

    level = grouping_id().cast("int")
    has_patient_id = col("patient_id").isNotNull()
    patient_count = array(*(F.sum(get_flag_name(i)) for i in range(16)))[level]
    return (
        lookup(
            claims,
            reference_tables.providers.select("provider_id", "specialty"),
            ["provider_id"],
        )
        .transform(
            lookup,
            reference_tables.patients.select("patient_id", "state"),
            ["patient_id"],
        )
        .groupBy("patient_id", *DIMENSIONS)
        .agg(*measure_columns(*measures))
        .withColumns(
            {flag_names[subset]: is_first for subset, is_first in flags.items()}
        )
        .groupBy(*DIMENSIONS)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            *(
                count_if(has_patient_id & col(name)).alias(name)
                for name in flag_names.values()
            ),
        )
        .cube(*DIMENSIONS)
        .agg(
            level.alias("grouping_level"),
            patient_count.alias("unique_patient_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(
            "grouping_level",
            *DIMENSIONS,
            measures[0],
            "unique_patient_count",
            *measures[1:],
        )
    )

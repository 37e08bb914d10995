"""Generate synthetic patients, providers and claims at any scale.

Every value is derived from the seed and the row id, so the tables are generated in parallel
without a shuffle and are identical on any cluster.
"""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    add_months,
    col,
    concat,
    date_add,
    date_sub,
    datediff,
    format_string,
    lit,
    map_from_arrays,
    rint,
    when,
)

from claimlake.functions.draws import KeyedRandom
from claimlake.synthetic.defects import inject_defects, write_test_batch
from claimlake.workspace import estimate_task_count

# Values that synthetic rows are sampled from.
STATES = ("CA", "TX", "FL", "NY", "IL", "PA", "OH", "GA")
GENDERS = ("F", "M")
SURNAMES = (
    "Abara",
    "Brandt",
    "Castillo",
    "Dang",
    "Eklund",
    "Farouk",
    "Greco",
    "Huang",
    "Iyer",
)
SPECIALTIES = (
    "Internal Medicine",
    "Cardiology",
    "Orthopedics",
    "Endocrinology",
    "Pulmonology",
    "Family Medicine",
)
DIAGNOSES = {
    "I10": "Essential hypertension",
    "E11.9": "Type 2 diabetes mellitus",
    "I50.9": "Heart failure",
    "J44.9": "Chronic obstructive pulmonary disease",
    "M54.5": "Low back pain",
    "Z00.0": "General medical examination",
}
PROCEDURES = ("99213", "99214", "93000", "71046", "80053", "36415")
PLACES = ("office", "hospital", "outpatient clinic", "pharmacy")
PAYER = "Medicare"

# Sampling weights for claim type and status, and the billed amount range for each type.
TYPE_SHARES = {
    "inpatient": 0.10,
    "outpatient": 0.30,
    "professional": 0.45,
    "pharmacy": 0.15,
}
STATUS_SHARES = {"paid": 0.86, "denied": 0.08, "pending": 0.06}
BILLED_RANGES = {
    "inpatient": (9000, 45000),
    "outpatient": (800, 9000),
    "professional": (120, 1800),
    "pharmacy": (20, 1200),
}

# Id format strings, applied to a 1-based row number.
PATIENT_ID = "PT%07d"
PROVIDER_ID = "PR%06d"
CLAIM_ID = "CLM%09d"
NPI = "999%07d"


def _map_lookup(key: Column, mapping: dict) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]


def _round_to_cents(amount: Column) -> Column:
    return rint(amount * 100) / 100


@dataclass(frozen=True)
class SyntheticBatch:
    """Generator for a synthetic batch with the given row counts, seed and as-of date."""

    spark: SparkSession
    patient_count: int
    provider_count: int
    claim_count: int
    seed: int
    as_of: date

    def __post_init__(self):
        if self.claim_count and not (self.patient_count and self.provider_count):
            raise ValueError("claims need at least one patient and one provider")

    def _numbers(self, count: int) -> tuple[DataFrame, KeyedRandom]:
        ids_df = self.spark.range(
            1, count + 1, numPartitions=estimate_task_count(self.spark, count)
        )
        return ids_df, KeyedRandom(self.seed, col("id"))

    def _years_back(
        self, rng: KeyedRandom, name: str, min_years: int, max_years: int
    ) -> Column:
        """Return a random date in the range [min_years, max_years) years before ``as_of``."""
        upper_bound, lower_bound = (
            add_months(lit(self.as_of), -12 * n) for n in (min_years, max_years)
        )
        days_back = rng.uniform(name, 0.0, datediff(upper_bound, lower_bound))
        return date_sub(upper_bound, days_back.cast("int"))

    def patients(self) -> DataFrame:
        """Generate patients aged 65 to 95 who enrolled one to eight years before ``as_of``."""
        ids_df, rng = self._numbers(self.patient_count)
        return ids_df.select(
            format_string(PATIENT_ID, "id").alias("patient_id"),
            self._years_back(rng, "birth", 65, 96).alias("date_of_birth"),
            rng.choice("gender", GENDERS).alias("gender"),
            rng.choice("home state", STATES).alias("state"),
            self._years_back(rng, "enrolment", 1, 8).alias("enrollment_start_date"),
            (rng.integer("risk", 10, 250) / 100).alias("risk_score"),
        )

    def providers(self) -> DataFrame:
        """Generate providers. As in real data, their names are not unique."""
        ids_df, rng = self._numbers(self.provider_count)
        return ids_df.select(
            format_string(PROVIDER_ID, "id").alias("provider_id"),
            concat(lit("Dr. "), rng.choice("surname", SURNAMES)).alias("provider_name"),
            rng.choice("specialty", SPECIALTIES).alias("specialty"),
            rng.choice("practice state", STATES).alias("state"),
            format_string(NPI, "id").alias("synthetic_npi"),
        )

    def claims(self) -> DataFrame:
        """Generate valid claims from the last two years for this batch's patients and providers."""
        ids_df, rng = self._numbers(self.claim_count)
        patient_number = rng.integer("patient", 1, max(self.patient_count, 1))
        provider_number = rng.integer("provider", 1, max(self.provider_count, 1))
        days_back = rng.integer("service", 0, 730).cast("int")
        claims_df = ids_df.withColumns(
            {
                "claim_id": format_string(CLAIM_ID, "id"),
                "patient_id": format_string(PATIENT_ID, patient_number),
                "provider_id": format_string(PROVIDER_ID, provider_number),
                "payer": lit(PAYER),
                "claim_type": rng.weighted_choice("type", TYPE_SHARES),
                "claim_status": rng.weighted_choice("status", STATUS_SHARES),
                "service_date": date_sub(lit(self.as_of), days_back),
                "diagnosis_code": rng.choice("diagnosis", list(DIAGNOSES)),
                "procedure_code": rng.choice("procedure", PROCEDURES),
                "place_of_service": rng.choice("place", PLACES),
            }
        )
        billed_range = _map_lookup(
            col("claim_type"), {k: list(v) for k, v in BILLED_RANGES.items()}
        )
        billed = _round_to_cents(
            rng.uniform("billed", billed_range[0], billed_range[1])
        )
        allowed = _round_to_cents(billed * rng.uniform("allowed", 0.55, 0.90))
        paid = _round_to_cents(allowed * rng.uniform("paid", 0.85, 1.00))
        admission_date = when(col("claim_type") == "inpatient", col("service_date"))
        return claims_df.withColumns(
            {
                "admission_date": admission_date,
                "discharge_date": date_add(
                    admission_date, rng.integer("stay", 1, 10).cast("int")
                ),
                "diagnosis_description": _map_lookup(col("diagnosis_code"), DIAGNOSES),
                "billed_amount": billed,
                "allowed_amount": allowed,
                "paid_amount": when(col("claim_status") == "paid", paid).otherwise(0.0),
            }
        ).withColumnRenamed("id", "source_position")

    def write(self, root: str, batch_id: str, run_time: datetime) -> dict[str, int]:
        """Write the batch with defects injected at the default rates and return their counts."""
        corrupted = inject_defects(self.claims(), self.seed)
        reference_tables = {"patients": self.patients(), "providers": self.providers()}
        write_test_batch(
            root, batch_id, corrupted, reference_tables, self.seed, run_time
        )
        return corrupted.planted

"""Tests for synthetic batch generation, defect injection and audit sampling."""

from collections import Counter
from math import sqrt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from claimlake.defaults import REPORTING_DATE
from claimlake.errors import InsufficientRowsError
from claimlake.functions.dates import age_by_birthdays
from claimlake.functions.money import cast_decimals_to_double
from claimlake.quality import rules
from claimlake.silver.cleaning import read_clean_claims
from claimlake.sources.raw import read_table
from claimlake.synthetic import generator, queries
from claimlake.synthetic.defects import inject_defects
from claimlake.synthetic.generator import SyntheticBatch
from tests.builders import claim, raw_table
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def batch(spark) -> SyntheticBatch:
    return SyntheticBatch(spark, 100, 20, 1000, seed=42, as_of=REPORTING_DATE)


def test_synthetic_claims_are_valid_and_have_referential_integrity(batch):
    claims_pdf = batch.claims().toPandas()
    assert claims_pdf.claim_id.is_unique and len(claims_pdf) == 1000
    assert set(claims_pdf.patient_id) <= {
        row.patient_id for row in batch.patients().collect()
    }
    assert set(claims_pdf.provider_id) == {
        row.provider_id for row in batch.providers().collect()
    }
    assert claims_pdf.paid_amount.between(0, claims_pdf.allowed_amount).all()
    assert (claims_pdf.allowed_amount < claims_pdf.billed_amount).all()
    assert ((claims_pdf.paid_amount > 0) == (claims_pdf.claim_status == "paid")).all()
    assert (
        claims_pdf.discharge_date.notna() == (claims_pdf.claim_type == "inpatient")
    ).all()
    for claim_type, billed in claims_pdf.groupby("claim_type").billed_amount:
        assert billed.between(*generator.BILLED_RANGES[claim_type]).all()
        assert len(billed) / 1000 == pytest.approx(
            generator.TYPE_SHARES[claim_type], abs=0.05
        )
    assert batch.claims().where(rules.is_defective()).isEmpty()


def test_synthetic_patients_cover_age_and_risk_ranges(spark):
    patients_df = SyntheticBatch(
        spark, 5000, 0, 0, seed=1, as_of=REPORTING_DATE
    ).patients()
    age = age_by_birthdays(col("date_of_birth"), REPORTING_DATE)
    ranges_df = patients_df.agg(
        F.min(age), F.max(age), F.min("risk_score"), F.max("risk_score")
    )
    assert tuple(ranges_df.first()) == (65, 95, 0.1, 2.5)


def test_injected_defects_are_exact_and_independent_of_partitioning(batch):
    corrupted_df, injected_counts = inject_defects(batch.claims(), seed=42)
    rows = corrupted_df.collect()
    actual_counts = {
        rules.MISSING_DIAGNOSIS: sum(row.diagnosis_code is None for row in rows),
        rules.NEGATIVE_PAYMENT: sum(row.paid_amount == -50 for row in rows),
        rules.INVALID_DISCHARGE: sum(
            row.claim_type == "inpatient" and row.discharge_date < row.service_date
            for row in rows
        ),
        rules.DUPLICATE_ROWS: len(rows) - len(set(rows)),
    }
    assert list(injected_counts.values()) == [15, 10, 5, 10]
    assert actual_counts == injected_counts
    assert_same_rows(
        inject_defects(batch.claims().repartition(3), seed=42).claims, rows
    )


def test_invalid_discharges_are_only_injected_into_inpatient_claims(spark):
    claims_df = raw_table(spark, "claims", [claim(claim_type=None) for _ in range(10)])
    corrupted_df, injected_counts = inject_defects(claims_df, seed=1)
    assert (list(injected_counts.values()), corrupted_df.count()) == ([1, 1, 0, 1], 11)


def test_duplicate_injection_requires_an_unmodified_claim(spark):
    with pytest.raises(InsufficientRowsError):
        inject_defects(raw_table(spark, "claims", [claim()]), seed=1)


def test_claim_sample_has_exact_size_and_is_spread_across_batches(
    spark, medium_dir, empty_dir
):
    sample_df = queries.exact_claim_sample(spark, medium_dir)
    sample_rows = sample_df.collect()
    population_df = cast_decimals_to_double(read_clean_claims(spark, medium_dir))
    claims = population_df.select(sample_df.columns[:-1]).collect()
    assert len(set(sample_rows)) == len(sample_rows) == round(len(claims) * 0.015)
    assert set(sample_rows) <= {(*row, len(claims)) for row in claims}
    sample_counts = Counter(row.batch_id for row in sample_rows)
    for batch_id, batch_size in Counter(row.batch_id for row in claims).items():
        assert abs(sample_counts[batch_id] - batch_size * 0.015) <= 5 * sqrt(
            batch_size * 0.015
        )
    assert queries.exact_claim_sample(spark, empty_dir).isEmpty()

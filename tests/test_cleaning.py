"""Tests for Silver cleaning rules and Gold tables, using ten rows with hand-computed results."""

from decimal import Decimal

import pytest

from claimlake.errors import DuplicateKeyError
from claimlake.gold import kpis
from claimlake.gold.queries import high_cost_diagnosis_drivers
from claimlake.gold.verification import verify_gold
from claimlake.quality.profile import build_check_table
from claimlake.quality.registers import Registers
from claimlake.schemas import CLAIMS
from claimlake.silver import cleaning, queries
from claimlake.silver.accounting import compute_cleaning_counts
from tests.builders import (
    claim,
    day,
    after_load_time,
    patient,
    provider,
    raw_table,
    silver,
    stay,
    write_tables,
)
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def claims(spark):
    p2_fields = {"patient_id": "P2", "provider_id": "R2"}
    p3_fields = {"patient_id": "P3", "provider_id": "R2", "paid_amount": 0.0}
    incomplete_fields = {
        "diagnosis_code": "  ",
        "billed_amount": 100.0,
        "paid_amount": None,
    }
    rows = [
        stay(10, 13, claim_id="C1", billed_amount=1000.0, paid_amount=800.0),
        stay(10, 13, claim_id="C1", billed_amount=1000.0, paid_amount=800.0),
        claim("C2", claim_type=" Outpatient\t", diagnosis_code=None),
        claim("C2", paid_amount=999.0),
        claim("C3", **p2_fields, diagnosis_code=None, paid_amount=-50.0),
        stay(36, 35, claim_id="C4", **p2_fields),
        stay(36, 35, claim_id="C5", **p2_fields, paid_amount=-50.0),
        claim("C6", **p2_fields, **incomplete_fields, service_date=day(41)),
        stay(42, 42, claim_id="C7", **p3_fields, billed_amount=400.0),
        claim("C8", **p3_fields, service_date=None, billed_amount=0.0),
    ]
    return raw_table(spark, "claims", rows)


@pytest.fixture(scope="module")
def registers(spark):
    return Registers(
        raw_table(
            spark,
            "patients",
            [patient(patient_id) for patient_id in ("P1", "P2", "P3", "P4")],
        ),
        raw_table(spark, "providers", [provider("R1"), provider("R2")]),
    )


def test_raw_quality_issues_are_counted_before_deduplication(claims, registers):
    assert dict(build_check_table(claims, registers).drop("check_label").collect()) == {
        "missing_diagnosis_code": 2,
        "negative_paid_amount": 2,
        "invalid_discharge_date": 2,
        "duplicate_claim_rows": 1,
        "duplicate_claim_ids": 2,
        "unknown_patient_id": 0,
        "unknown_provider_id": 0,
    }


def test_clean_claims_standardises_imputes_and_derives_columns(claims):
    columns = ("claim_id", "claim_type", "diagnosis_description", "length_of_stay_days")
    expected = [
        ("C1", "inpatient", "Hypertension", 3),
        ("C2", "outpatient", "Unknown diagnosis", None),
        ("C6", "outpatient", "Unknown diagnosis", None),
        ("C7", "inpatient", "Hypertension", 0),
        ("C8", "outpatient", "Hypertension", None),
    ]
    assert_same_rows(cleaning.clean_claims(claims).select(*columns), expected)


def test_quarantined_claims_keep_raw_values_and_list_all_reasons(claims):
    quarantine_df = cleaning.quarantined_claims(
        cleaning.deduplicate_keep_earliest(claims), separator="_and_"
    )
    expected = [
        ("C3", None, "negative_paid_amount"),
        ("C4", "I10", "invalid_discharge_date"),
        ("C5", "I10", "negative_paid_amount_and_invalid_discharge_date"),
    ]
    assert_same_rows(
        quarantine_df.select("claim_id", "diagnosis_code", "quarantine_reason"),
        expected,
    )


def test_cleaning_row_counts_reconcile(claims, registers):
    counts_df = compute_cleaning_counts(
        claims, cleaning.deduplicate_keep_earliest(claims), registers
    )
    assert_same_rows(counts_df, [("001", 10, 2, 3, 5, 2, 0, 0)])


def test_deduplication_keeps_earliest_record_even_if_invalid(spark):
    rows = [
        claim("untimed loses", ingestion_timestamp_utc=None, paid_amount=1.0),
        claim("untimed loses", paid_amount=2.0),
        claim("invalid first"),
        claim(
            "invalid first",
            ingestion_timestamp_utc=after_load_time(hours=-1),
            paid_amount=-0.004,
        ),
    ]
    assert_same_rows(
        silver(spark, rows).select("claim_id", "paid_amount"), [("untimed loses", 2)]
    )


def test_monthly_table_handles_null_dates_and_zero_denominators(claims):
    monthly_df = kpis.monthly_cost_utilization(cleaning.clean_claims(claims)).select(
        "service_month",
        "claim_count",
        "total_billed_amount",
        "total_paid_amount",
        "average_length_of_stay_days",
        "paid_to_billed_ratio",
    )
    expected = [
        (1, 2, 1200, 900, 3.0, 0.75),
        (2, 2, 500, 0, 0.0, 0.0),
        (None, 1, 0, 0, None, None),
    ]
    assert set(map(tuple, monthly_df.collect())) == set(expected)


def test_high_cost_threshold_is_interpolated_between_patient_totals(claims):
    flagged_df = kpis.flag_high_cost(kpis.patient_totals(cleaning.clean_claims(claims)))
    expected = [("P1", 900, 720, True), ("P2", 0, 720, False), ("P3", 0, 720, False)]
    assert_same_rows(flagged_df, expected)


def test_tied_totals_are_all_flagged_high_cost(spark):
    rows = [claim(patient_id=patient_id, paid_amount=0.1) for patient_id in "aaabbb"]
    rows.append(claim(patient_id="c", paid_amount=0.3))
    flagged_df = kpis.flag_high_cost(kpis.patient_totals(silver(spark, rows)))
    assert_same_rows(
        flagged_df,
        [(patient_id, Decimal("0.3"), Decimal("0.3"), True) for patient_id in "abc"],
    )


def test_duplicate_reference_key_raises_even_without_matching_claims(spark, claims):
    cleaned_df = cleaning.clean_claims(claims)
    with pytest.raises(DuplicateKeyError, match="provider_id"):
        kpis.provider_performance(
            cleaned_df, raw_table(spark, "providers", [provider("R9")] * 2)
        )
    with pytest.raises(DuplicateKeyError, match="patient_id"):
        kpis.patient_utilization(
            cleaned_df, raw_table(spark, "patients", [patient("P9")] * 2)
        )


def test_verify_gold_detects_mismatched_totals(claims, registers):
    cleaned_df = cleaning.clean_claims(claims)
    gold = kpis.build_gold_tables(cleaned_df, registers)
    single_provider_df = gold.provider_performance.filter("provider_id > 'R1'")
    incomplete_gold = gold._replace(provider_performance=single_provider_df)
    assert verify_gold(cleaned_df, incomplete_gold).first().totals_agree is False


def test_saving_study_overwrites_previous_output(spark, tmp_path):
    for code in ("old", "new"):
        data_dir = write_tables(tmp_path / code, claims=[claim(diagnosis_code=code)])
        high_cost_diagnosis_drivers(spark, data_dir, str(tmp_path))
    (saved_row,) = spark.read.parquet(
        str(tmp_path / "high_cost_diagnosis_drivers")
    ).collect()
    assert saved_row.diagnosis_code == "new"
    assert saved_row.study_published_at_utc is not None


def test_empty_quarantine_is_written_with_full_schema(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw", claims=[claim()])
    assert queries.quarantine_claims(spark, data_dir, str(tmp_path)).isEmpty()
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine_claims"))
    assert quarantine_df.columns == [
        *CLAIMS.names,
        "quarantine_reason",
        "quarantined_at_utc",
    ]


def test_quarantine_release_cleans_and_writes_earliest_valid_record(spark, tmp_path):
    rows = [
        claim("fixed", paid_amount=-1.0),
        claim("fixed", paid_amount=-2.0),
        claim("fixed", paid_amount=3.005, diagnosis_code=""),
        claim("fixed", paid_amount=4.0),
        claim("still bad", paid_amount=-5.0),
        claim("went bad"),
        claim("went bad", paid_amount=-6.0),
    ]
    queries.quarantine_release(
        spark, write_tables(tmp_path / "raw", claims=rows), str(tmp_path)
    )
    columns = ("claim_id", "diagnosis_code", "paid_amount")
    released_df = spark.read.parquet(str(tmp_path / "released_claims")).select(*columns)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine_claims")).select(
        *columns
    )
    assert_same_rows(released_df, [("fixed", "UNKNOWN", Decimal("3.01"))])
    assert_same_rows(quarantine_df, [("still bad", "I10", -5.0)])

"""Query tests with hand-computed results on small inputs covering ties, nulls and boundaries."""

from collections.abc import Callable
from datetime import date

import pytest
from pyspark.sql import DataFrame

from claimlake.registry import discover_queries
from tests.builders import (
    NAN,
    claim,
    day,
    after_load_time,
    patient,
    provider,
    stay,
    write_tables,
)
from tests.comparison import assert_same_rows


@pytest.fixture
def query(spark, tmp_path_factory) -> Callable[..., DataFrame]:
    """Return a helper that runs a query by name on the given raw rows."""

    def run(name: str, **tables: list[dict]) -> DataFrame:
        return discover_queries()[name](
            spark, write_tables(tmp_path_factory.mktemp(name), **tables)
        )

    return run


def paid(
    amount: float | None, patient_id: str | None = "P1", on: date = day(10), **overrides
) -> dict:
    return claim(
        paid_amount=amount, patient_id=patient_id, service_date=on, **overrides
    )


def test_cube_distinguishes_nulls_from_totals_and_counts_distinct_patients(query):
    claims = [paid(1.0), paid(2.0, on=day(-5)), paid(None, "stranger"), paid(4.0, None)]
    cube_df = query(
        "cost_cube", claims=claims, patients=[patient()], providers=[provider()]
    )
    metrics_df = cube_df.drop("specialty", "claim_type", "total_billed_amount")
    assert_same_rows(
        metrics_df.filter("grouping_level IN (7, 11, 15)"),
        [
            (7, 2024, None, 1, 1, 2.0),
            (7, 2025, None, 3, 2, 5.0),
            (11, None, "CA", 2, 1, 3.0),
            (11, None, None, 2, 1, 4.0),
            (15, None, None, 4, 2, 7.0),
        ],
    )
    assert_same_rows(
        cube_df.groupBy("grouping_level").sum("claim_count"),
        [(n, 4) for n in range(16)],
    )


def test_concentration_rounds_patient_count_up_and_breaks_ties(query):
    claims = [
        paid(40.0, "A"),
        paid(40.0, "B"),
        paid(20.0, "C"),
        paid(None, "D"),
        paid(9.0, None),
    ]
    shares_df = query("cost_concentration", claims=claims).filter(
        "top_percent IN (1, 25, 26, 75, 100)"
    )
    expected = [
        (1, 1, 40.0, 40.0, 0.4),
        (25, 1, 40.0, 40.0, 0.4),
        (26, 2, 80.0, 40.0, 0.8),
        (75, 3, 100.0, 20.0, 1.0),
        (100, 4, 100.0, 0.0, 1.0),
    ]
    assert_same_rows(shares_df, expected)


def test_persistence_includes_ties_and_skips_years_without_next_year_data(query):
    base_year = date(2020, 12, 31)
    next_year = date(2021, 1, 1)
    year_after_gap = date(2023, 1, 1)
    claims = [
        paid(9.0, "A", base_year),
        paid(9.0, "B", base_year),
        paid(1.0, "C", base_year),
    ]
    claims += [
        paid(2.0, "A", next_year),
        paid(5.0, "D", next_year),
        paid(7.0, "A", year_after_gap),
    ]
    expected = [
        (2020, "high", "other", 1, 9.0, 2.0),
        (2020, "high", "none", 1, 9.0, 0.0),
        (2020, "other", "none", 1, 1.0, 0.0),
        (2020, "none", "high", 1, 0.0, 5.0),
    ]
    assert_same_rows(query("high_cost_persistence", claims=claims), expected)


def test_member_months_start_at_first_full_month_of_enrollment(query):
    november = date(2025, 11, 1)
    december = date(2025, 12, 1)
    patients = [
        patient("on the first", enrollment_start_date=november),
        patient("on the second", enrollment_start_date=date(2025, 11, 2)),
        patient("stateless", enrollment_start_date=december, state=None),
        patient("never", enrollment_start_date=None),
    ]
    claims = [
        paid(5.0, "on the second", date(2025, 11, 20)),
        paid(7.0, "on the second", date(2025, 12, 31), claim_type="Inpatient"),
        paid(9.0, "never", december),
    ]
    expected = [
        (november, "CA", 1, 0, 0.0, 0.0, 0.0),
        (december, "CA", 2, 1, 7.0, 3.5, 500.0),
        (december, None, 1, 0, 0.0, 0.0, 0.0),
    ]
    assert_same_rows(
        query("paid_per_member_month", claims=claims, patients=patients), expected
    )


def test_age_bands_use_completed_years_and_include_members_without_claims(query):
    birth_dates = {
        "A": date(1956, 1, 2),
        "B": date(1961, 1, 1),
        "C": date(1956, 1, 1),
        "D": None,
    }
    patients = [
        patient(patient_id, date_of_birth=dob)
        for patient_id, dob in birth_dates.items()
    ]
    claims = [paid(3.0, "A"), paid(None, "C"), paid(50.0, "stranger")]
    expected = [
        (65, "F", 2, 1, 1, 3.0, 1.5),
        (70, "F", 1, 0, 1, 0.0, 0.0),
        (None, "F", 1, 1, 0, 0.0, 0.0),
    ]
    assert_same_rows(query("age_band_cost", claims=claims, patients=patients), expected)


def test_provider_trend_windows_by_calendar_month_not_row_offset(query):
    months = [date(2024, 1, 1), date(2024, 12, 1), date(2025, 1, 1), date(2025, 3, 1)]
    claims = [
        paid(amount, on=month) for amount, month in zip([1.0, 2.0, 4.0, 0.0], months)
    ]
    claims += [
        paid(12.0, on=months[2], provider_id=provider_id)
        for provider_id in ("R2", None)
    ]
    expected = [
        ("R1", months[0], 1, 1.0, 0.0, 1.0, 1.0),
        ("R1", months[1], 1, 2.0, 0.0, 3.0, 1.0),
        ("R1", months[2], 1, 4.0, 2.0, 6.0, 0.25),
        ("R1", months[3], 1, 0.0, 0.0, 6.0, None),
        ("R2", months[2], 1, 12.0, 0.0, 12.0, 0.75),
    ]
    assert_same_rows(query("provider_monthly_trend", claims=claims), expected)


def test_provider_exactly_at_iqr_threshold_is_not_an_outlier(query):
    totals_by_specialty = {
        "on": [999.91, 1000.01, 1000.02, 1000.07, 1000.16],
        "above": [999.91, 1000.01, 1000.02, 1000.07, 1000.17],
        "interpolated": [0.01, 0.01, 0.09, 0.10, 0.14, 0.28],
        "beyond": [0.01, 0.01, 0.09, 0.10, 0.14, 0.29],
        "alone": [5.0],
    }
    claims = [paid(9e6, provider_id="few") for _ in range(9)]
    providers = []
    for specialty, amounts in totals_by_specialty.items():
        for index, amount in enumerate(amounts):
            providers.append(
                provider(provider_id := f"{specialty} {index}", specialty=specialty)
            )
            claims += [
                paid(None if n else amount, provider_id=provider_id) for n in range(30)
            ]
    providers.append(provider("few", specialty="on"))
    result_rows = query(
        "provider_peer_outliers", claims=claims, providers=providers
    ).collect()
    assert len(result_rows) == len(providers) - 1
    assert {row.provider_id for row in result_rows if row.is_outlier} == {
        "above 4",
        "beyond 5",
    }
    quartiles = {row[4:7] for row in result_rows if row.specialty == "interpolated"}
    assert_same_rows(quartiles, [(0.03 / 30, 0.095 / 30, 0.13 / 30)])


def test_duplicate_billing_compares_cents_and_never_matches_nulls(query):
    claims = [
        claim("B", billed_amount=200.004),
        claim("a", claim_status="denied", paid_amount=0.0),
        claim("b"),
        claim("a cent more", billed_amount=200.005),
        *(claim(claim_id, procedure_code=None) for claim_id in ("x", "y")),
    ]
    result_df = query("suspected_duplicate_billing", claims=claims)
    duplicates_df = result_df.select(
        "claim_id", "original_claim_id", "group_size", "paid_twice"
    )
    assert_same_rows(duplicates_df, [("a", "B", 3, False), ("b", "B", 3, True)])


def test_history_keeps_latest_update_per_day_and_drops_no_op_updates(query):
    def make_update(update_id: int, days: int | None, **overrides) -> dict:
        ingested_at = None if days is None else after_load_time(days=days)
        return patient(
            update_id=update_id, ingestion_timestamp_utc=ingested_at, **overrides
        )

    updates = [
        make_update(2, 0),
        make_update(1, 0, state="TX"),
        make_update(3, 1, risk_score=NAN),
        make_update(4, 2, risk_score=None),
        make_update(5, None, state="OR"),
        make_update(6, 3, state="ca", risk_score=None),
        make_update(7, 0, patient_id="new"),
    ]
    expected = [
        ("P1", 1, "CA", 1.0, None, date(2025, 3, 2), False),
        ("P1", 2, "CA", None, date(2025, 3, 2), date(2025, 3, 4), False),
        ("P1", 3, "ca", None, date(2025, 3, 4), None, True),
        ("new", 1, "CA", 1.0, date(2025, 3, 1), None, True),
    ]
    history_df = query("patient_history", patients=[patient()], patient_updates=updates)
    assert_same_rows(history_df, expected)


def test_drift_uses_six_batch_baseline_and_requires_z_score_above_three(query):
    defect_and_row_counts = [
        (4, 4),
        (0, 4),
        (9, 9),
        (0, 1),
        (0, 1),
        (0, 1),
        (0, 2),
        (16, 16),
    ]
    claims = [
        paid(-1.0 if row_index < defect_count else NAN, batch_id=str(batch_index))
        for batch_index, (defect_count, row_count) in enumerate(defect_and_row_counts)
        for row_index in range(row_count)
    ]
    drift_df = query("batch_quality_drift", claims=claims).filter(
        "quality_check = 'negative_paid_amount' AND batch_id IN ('0', '1', '2', '7')"
    )
    expected = [
        ("0", None, None, False),
        ("1", 1.0, None, False),
        ("2", 0.5, 3.0, False),
        ("7", 0.5, 4.0, True),
    ]
    assert_same_rows(
        drift_df.select("batch_id", "baseline_rate", "z_score", "drifted"), expected
    )


def test_each_consistency_rule_triggers_just_past_its_boundary(query):
    violations_by_rule = {
        "paid_above_allowed": claim(paid_amount=150.005),
        "allowed_above_billed": claim(allowed_amount=200.01),
        "payment_without_paid_status": claim(claim_status=" Denied", paid_amount=0.01),
        "inpatient_without_dates": stay(10, 11, discharge_date=None),
        "negative_stay": stay(10, 11, admission_date=day(12)),
        "before_enrollment": claim(service_date=date(2019, 12, 31)),
        "unlisted_diagnosis": claim(diagnosis_code="i10"),
        "description_differs": claim(diagnosis_description=None),
    }
    consistent_claims = [
        claim(paid_amount=150.004),
        claim(allowed_amount=None),
        claim(claim_status="pending", paid_amount=0.0),
        stay(10, 10),
        claim(service_date=date(2020, 1, 1)),
        claim(service_date=date(2019, 1, 1), patient_id="stranger"),
        claim(diagnosis_code=None),
    ]
    result_df = query(
        "claim_consistency_checks",
        claims=[*violations_by_rule.values(), *consistent_claims],
        patients=[patient()],
        diagnosis_codes=[
            {"diagnosis_code": "I10", "diagnosis_description": "Hypertension"}
        ],
    )
    expected = [(row["claim_id"], rule) for rule, row in violations_by_rule.items()]
    assert_same_rows(result_df.select("claim_id", "rule_name"), expected)


def test_revision_impact_uses_latest_valid_version_of_silver_claims(query):
    claims = [
        claim("settled", claim_status="pending", paid_amount=0.0),
        claim("settled", paid_amount=30.0, service_date=day(50)),
        claim("settled", paid_amount=-1.0),
        claim("resent", paid_amount=5.0),
        claim("resent", paid_amount=5.001),
        claim("quarantined", paid_amount=-1.0),
        claim("quarantined"),
    ]
    expected = [(date(2025, 1, 1), 2, 1, 1, 5.0, 35.0, 30.0)]
    assert_same_rows(query("claim_revision_impact", claims=claims), expected)


def test_continuity_counts_days_not_claims_and_breaks_ties_by_id(query):
    visits = [("R2", 1), ("R2", 1), ("R2", 2), ("R1", 3), ("R1", 4), (None, 5)]
    claims = [
        paid(1.0, on=day(day_number), provider_id=provider_id)
        for provider_id, day_number in visits
    ]
    result_df = query("continuity_of_care", claims=[*claims, paid(1.0, "once")])
    assert_same_rows(
        result_df, [("P1", 4, 2, "R1", 0.5, 1 / 3), ("once", 1, 1, "R1", 1.0, None)]
    )


def test_mistyped_dates_do_not_affect_reserves_of_other_months(query):
    def make_claim(amount: float, service_date: date, days_after_load: int) -> dict:
        return paid(
            amount,
            on=service_date,
            ingestion_timestamp_utc=after_load_time(days=days_after_load),
        )

    october, november, december = (date(2025, month, 1) for month in (10, 11, 12))
    claims = [
        make_claim(100.0, october, 220),
        make_claim(100.0, october, 250),
        make_claim(50.0, october, 280),
        make_claim(100.0, november, 250),
        make_claim(100.0, november, 280),
        make_claim(40.0, december, 280),
    ]
    expected = [
        (october, 2, 250.0, 1.0, 0.0),
        (november, 1, 200.0, 0.8, 50.0),
        (december, 0, 40.0, 0.4, 60.0),
    ]
    assert_same_rows(query("unreported_claim_reserve", claims=claims), expected)
    far_future = date(2030, 1, 1)
    far_past = date(1925, 12, 1)
    mistyped_claims = [
        make_claim(1.0, far_future, 280),
        make_claim(1.0, october, 9_000),
        make_claim(1.0, far_past, 220),
        make_claim(9.0, far_past, 280),
    ]
    expected += [(far_future, -49, 1.0, None, None), (far_past, 1_200, 10.0, 1.0, 0.0)]
    assert_same_rows(
        query("unreported_claim_reserve", claims=claims + mistyped_claims), expected
    )


def test_growth_effects_are_rounded_once_and_sum_to_total_change(query):
    prior_year = date(2020, 6, 1)
    current_year = date(2021, 6, 1)
    year_after_gap = date(2023, 6, 1)
    claims = [
        paid(0.01, on=prior_year),
        paid(10.0, on=prior_year, procedure_code="dropped"),
    ]
    claims += [
        paid(5.0, on=current_year),
        paid(None, on=current_year),
        paid(7.0, on=current_year, procedure_code=None),
    ]
    result_df = query(
        "cost_growth_drivers", claims=[*claims, paid(1.0, on=year_after_gap)]
    )
    expected = [
        (2021, "outpatient", "X1", 1, 2, 0.01, 5.0, 0.01, 4.98, 0.0),
        (2021, "outpatient", "dropped", 1, 0, 10.0, 0.0, 5.0, 0.0, -15.0),
        (2021, "outpatient", None, 0, 1, 0.0, 7.0, 0.0, 0.0, 7.0),
    ]
    assert_same_rows(result_df, expected)


def test_settings_diff_reports_each_changed_setting(query):
    claims = [
        paid(0.01, diagnosis_code=""),
        paid(0.0),
        paid(-1.0, discharge_date=day(1)),
    ]
    patients = [patient(date_of_birth=date(1956, 1, 10))]
    tables_with_averages = (
        "monthly_cost_utilization",
        "provider_performance",
        "patient_utilization",
    )
    expected = [
        ("silver_claims", "diagnosis_description", 1, None, None),
        ("quarantine_claims", "quarantine_reason", 1, None, None),
        ("diagnosis_cost_utilization", "row_added", 1, None, None),
        ("diagnosis_cost_utilization", "row_removed", 1, None, None),
        ("patient_utilization", "age_years", 1, 70.0, 69.0),
        *(
            (name, "average_paid_amount", 1, 0.005, 0.01)
            for name in tables_with_averages
        ),
    ]
    assert_same_rows(
        query("settings_change_diff", claims=claims, patients=patients), expected
    )

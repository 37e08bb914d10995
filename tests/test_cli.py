"""End-to-end CLI tests, from synthetic batch generation to the dashboard report."""

from datetime import date

import pytest

from claimlake.cli import main
from claimlake.plans.batch_run import run_report
from claimlake.plans.stages import GOLD_STAGE, SILVER_STAGE
from claimlake.sources.lake import Lake
from tests.builders import claim, day, patient, provider, write_claims, write_tables


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that replaces ``@`` with the test's temporary directory."""

    def run(command_line: str) -> int:
        return main(
            [arg.replace("@", str(tmp_path)) for arg in command_line.split()], spark
        )

    return run


def test_synthetic_batches_with_overlapping_ids_load_into_one_lake(
    spark, command, tmp_path, capsys
):
    assert command("generate --output @/raw --batch-id b1") == 0
    assert (
        command("generate --output @/raw --batch-id b2 --claims 500 --patients 50") == 0
    )
    assert command("run --input @/raw --lake @/lake --batch-folders") == 0
    full_batch, small_batch = (
        run_report(Lake(spark, f"{tmp_path}/lake")).orderBy("batch_id").collect()
    )
    assert (
        full_batch.status,
        full_batch.raw_claim_rows,
        small_batch.raw_claim_rows,
    ) == ("published", 10_100, 505)
    assert full_batch.silver_claim_rows + full_batch.quarantined_claim_rows == 10_000
    assert 145 <= full_batch.quarantined_claim_rows <= 150
    assert (
        full_batch.high_cost_patient_count,
        small_batch.high_cost_patient_count,
    ) == (100, 5)

    capsys.readouterr()
    assert command("report --lake @/lake --batch-id b1 --specialty Cardiology") == 0
    stdout = capsys.readouterr().out
    assert f"${full_batch.total_paid_amount:,.0f}" in stdout
    assert "Duplicate Claim Rows" in stdout
    assert command("report --lake @/lake --batch-id b1") == 0
    provider_section = (
        capsys.readouterr().out.partition("# provider_table")[2].partition("\n#")[0]
    )
    assert provider_section.count("\nb1,") == 150


def test_cli_options_are_applied_to_output_tables(spark, command, tmp_path):
    claims = [
        claim(paid_amount=-1.0, discharge_date=day(1)),
        *(claim(diagnosis_code=" ", paid_amount=paid) for paid in (0.1, 0.0)),
    ]
    reference_tables = {
        "patients": [patient(date_of_birth=date(1956, 1, 10))],
        "providers": [provider()],
    }
    write_tables(tmp_path / "raw", claims=claims, **reference_tables)
    options = "--reason-separator + --imputed-description n/a --age-method birthdays"
    options += " --average-places 1 --as-of 2026-01-01"
    assert command(f"run --input @/raw --lake @ {options}") == 0
    lake = Lake(spark, str(tmp_path))
    reason = lake.read(SILVER_STAGE, "quarantine_claims").first().quarantine_reason
    assert reason == "negative_paid_amount+invalid_discharge_date"
    assert (
        lake.read(GOLD_STAGE, "diagnosis_cost_utilization")
        .first()
        .diagnosis_description
        == "n/a"
    )
    patient_row = lake.read(GOLD_STAGE, "patient_utilization").first()
    assert (patient_row.age_years, patient_row.average_paid_amount) == (69, 0.1)


def test_stages_run_individually_and_reject_reruns(spark, command, tmp_path):
    write_tables(
        tmp_path / "raw", claims=[claim()], patients=[patient()], providers=[provider()]
    )
    assert command("export --lake @/lake --output @/csv") == 1
    for stage in ("profile --input @/raw", "bronze --input @/raw", "silver", "gold"):
        assert command(f"{stage} --lake @/lake") == 0
    assert Lake(spark, f"{tmp_path}/lake").finished(GOLD_STAGE) == ["001"]
    for stage in ("bronze --input @/raw", "silver", "gold"):
        assert command(f"{stage} --lake @/lake --batch 001") == 1
    assert command("export --lake @/lake --output @/csv") == 0


def test_queries_and_streams_run_by_name(spark, command, tmp_path, capsys):
    write_claims(tmp_path / "landing" / "claims.parquet", [claim(batch_id="007")])
    assert command("query batch_list --input @/landing --save-to @/result") == 0
    assert spark.read.parquet(f"{tmp_path}/result").first().batch_id == "007"
    assert command("query quarantine_claims --input @/landing --tables @/kept") == 0
    assert (tmp_path / "kept" / "quarantine_claims").is_dir()
    assert command("stream bronze --input @/landing --output @/job") == 0
    assert "007" in capsys.readouterr().out

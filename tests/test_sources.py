"""Tests for reading manually entered CSV, manifests and batch directories from other tools."""

import json
import random
from datetime import date
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from claimlake.errors import MissingColumnError, MissingDataError
from claimlake.plans.queries import batch_run_end_to_end
from claimlake.schemas import CLAIMS, RAW_TABLES
from claimlake.silver.cleaning import clean_claims
from claimlake.silver.queries import csv_claim_ingest
from claimlake.sources.lake import batch_folder, batch_of_folder
from claimlake.sources.raw import read_table
from tests import brute_force
from tests.builders import (
    LOAD_TIME,
    claim,
    patient,
    provider,
    table,
    write_claims,
    write_tables,
)
from tests.comparison import assert_same_rows


def make_csv_line(
    day: str = "2025-03-09", text: str = "Cough", amount: str = "1.50", end="ward"
) -> str:
    return f"C1,P1,R1,Plan, Inpatient\t,{day},,,I10,{text},X1,{amount},,2,PAID,{end}"


# Synthetic CSV lines, most of them intentionally corrupted.
VALID_DATES = ["03/09/2025", " 20250309 ", "1582-10-10"]
INVALID_DATES = ["2025-02-30", "2025-3-9", "0000-01-01", "soon", " "]
AMOUNT_CASES = [
    " -5 ",
    "5.",
    ".5",
    "+5",
    "1e3",
    "NaN",
    '"$1,200.00"',
    "(5.00)",
    "\t5",
    '"5\n"',
    '"7"',
]
TEXT_CASES = [
    '"a, ""b"" \\"',
    '""',
    '""""',
    'a"b',
    '"a"b',
    '"open',
    ' "a"',
    "a\\",
    '"a\nb"',
    " pad ",
]
CSV_LINES = [
    *(make_csv_line(day=day) for day in VALID_DATES + INVALID_DATES),
    *(make_csv_line(amount=amount) for amount in AMOUNT_CASES),
    *(make_csv_line(text=text) for text in TEXT_CASES),
    *(make_csv_line(end=end) for end in ("", "a,b", '"x', "ward\n")),
    make_csv_line(text='"' + 'long "" , ' * 20_000 + '"'),
    make_csv_line(amount="\N{ARABIC-INDIC DIGIT FIVE}"),
    *("claim_id,patient_id", "claim_id", "," * 15, "", None),
]


def get_expected_claims(lines: list[dict]) -> list[tuple]:
    return [
        (line["line_id"], *brute_force.parse_csv_claim(line["line_text"]))
        for line in lines
        if not (line["line_text"] or "").startswith("claim_id,")
    ]


def test_csv_ingest_handles_corrupted_lines(spark, tmp_path):
    lines = [
        {"line_id": line_id, "source_file_name": "keyed.csv", "line_text": text}
        for line_id, text in enumerate(CSV_LINES)
    ]
    data_dir = write_tables(tmp_path / "raw", claim_csv_lines=lines)
    expected = get_expected_claims(lines)
    assert_same_rows(csv_claim_ingest(spark, data_dir, str(tmp_path)), expected)
    expected_malformed = [
        (n, "keyed.csv", CSV_LINES[n], True)
        for n, malformed, *_ in expected
        if malformed
    ]
    assert len(expected_malformed) == 9
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "malformed_lines")), expected_malformed
    )


def test_csv_ingest_handles_fuzzed_fields(spark, tmp_path):
    rng = random.Random(5)

    def random_text() -> str:
        """Return random text drawn mostly from characters that CSV parsers treat specially."""
        return "".join(rng.choices('""",, \\\n\r\t\0#a1', k=rng.randrange(5)))

    def random_field() -> str:
        return rng.choice(
            [random_text(), *['"' + random_text().replace('"', '""') + '"'] * 2]
        )

    texts = (
        random_field()
        + make_csv_line(text=random_field(), end=random_field()).removeprefix("C1")
        for _ in range(3000)
    )
    lines = [
        {"line_id": line_id, "line_text": text} for line_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, claim_csv_lines=lines)
    assert_same_rows(csv_claim_ingest(spark, data_dir), get_expected_claims(lines))


def test_csv_ingest_parses_sample_data(spark, medium_dir):
    lines = [
        row.asDict()
        for row in read_table(spark, medium_dir, "claim_csv_lines").collect()
    ]
    assert_same_rows(csv_claim_ingest(spark, medium_dir), get_expected_claims(lines))


def test_read_table_fails_fast_on_missing_table(spark, tmp_path):
    with pytest.raises(MissingDataError, match="claims.parquet"):
        read_table(spark, str(tmp_path), "claims")


def test_batch_dir_names_match_spark_partition_naming(spark, tmp_path):
    batch_ids = [
        "007",
        "",
        "".join(map(chr, range(1, 64))),
        "".join(map(chr, range(64, 128))),
    ]
    df = table(
        spark, "batch_id string, n int", [(batch_id, 1) for batch_id in batch_ids]
    )
    df.write.partitionBy("batch_id").parquet(str(tmp_path / "t"))
    assert {path.name for path in tmp_path.glob("t/batch_id=*")} == set(
        map(batch_folder, batch_ids)
    )
    assert [
        batch_of_folder(batch_folder(batch_id)) for batch_id in batch_ids
    ] == batch_ids


def write_batch_with_pandas(
    root: Path, batch_id: str, claims: list[dict], drop_column: str = ""
) -> Path:
    """Write a batch as an external tool would: string timestamps, no batch_id or source_position."""
    batch_dir = root / batch_folder(batch_id)
    batch_dir.mkdir(parents=True)
    tables = {"claims": claims, "patients": [patient()], "providers": [provider()]}
    for name, rows in tables.items():
        pandas_df = pd.DataFrame(rows, columns=RAW_TABLES[name].names)
        pandas_df["ingestion_timestamp_utc"] = LOAD_TIME.isoformat()
        pandas_df = pandas_df.drop(
            columns=["batch_id", "source_position", drop_column], errors="ignore"
        )
        pandas_df.to_parquet(batch_dir / f"{name}.parquet")
    manifest = {
        "record_counts": {"claims_including_duplicates": len(claims)},
        "intentional_quality_issues": {"negative_paid_amount": 0},
    }
    (batch_dir / "metadata.json").write_text(json.dumps(manifest, indent=2))
    return batch_dir


def test_missing_column_in_one_file_fails_before_any_write(spark, tmp_path):
    data_dir = write_tables(tmp_path / "raw")
    claims_path = tmp_path / "raw" / "claims.parquet"
    claims_path.unlink()
    write_claims(claims_path / "2.parquet", [claim()])
    incomplete_table = pq.read_table(claims_path / "2.parquet").drop_columns(
        "paid_amount"
    )
    pq.write_table(incomplete_table, claims_path / "1.parquet")
    with pytest.raises(
        MissingColumnError, match="1.parquet lacks the column paid_amount"
    ):
        batch_run_end_to_end(spark, data_dir, str(tmp_path / "lake"))
    assert not (tmp_path / "lake").exists()
    pq.write_table(incomplete_table, claims_path / "2.parquet")
    with pytest.raises(MissingColumnError):
        read_table(spark, data_dir, "claims")

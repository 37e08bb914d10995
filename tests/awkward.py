"""A small, deliberately corrupted set of raw tables for edge-case tests. All data is synthetic.

Values are sampled from short lists so that ties, duplicates and boundary cases are common.
"""

import random
from datetime import UTC, date, datetime, timedelta

from tests.builders import NAN, claim, manifest, patient, provider

INFINITY = float("inf")
PATIENTS = [f"P{number}" for number in range(1, 22)]
PROVIDERS = [f"R{number}" for number in range(1, 15)]
BATCHES = ["007", "7", "012", "013", "023", "024", "", "z/1=2 %41*"]
AMOUNTS = [
    0.0,
    -0.0,
    0.005,
    0.125,
    1.005,
    2.675,
    10.0,
    10.0,
    99.99,
    1234.5,
    None,
    NAN,
    1e16,
]
TYPES = [
    "inpatient",
    "inpatient",
    " Inpatient\t",
    "outpatient",
    "\xa0PHARMACY\n",
    "",
    None,
]
STATUSES = [
    "paid",
    "paid",
    "PAID ",
    "denied",
    "pending",
    "\N{EM SPACE}Pending",
    "void",
    None,
]
CODES = [
    "I10",
    "I10",
    "E11",
    "J44",
    "i10",
    " I10",
    "Z\xe9",
    "UNKNOWN",
    "",
    " \t",
    "\xa0",
    None,
]
DESCRIPTIONS = [
    "Hypertension",
    "Hypertension",
    ' a, "b" \\ \n\xb5 ',
    "x\r\ny",
    "",
    None,
]
RISKS = [0.1, 0.125, 1.005, 1.5, 2.5, 0.0, -1.0, NAN, None]
MIDNIGHT = datetime(2025, 1, 1, tzinfo=UTC)
TIMES = [
    None,
    *(
        MIDNIGHT + timedelta(days=days, microseconds=micros)
        for days in (-200, 0, 31, 90)
        for micros in (-1, 0, 1)
    ),
]
MANIFESTS = {
    "007": [
        None,
        "",
        '{"intentional_quality_issues": {"negative_paid_amount": 1',
        "[1]",
    ],
    "7": [
        '{"intentional_quality_issues": {"unknown_patient_id": 0, "other": "1", "x": 1.0}}',
        '{"intentional_quality_issues": {"negative_paid_amount": 9999}} and more',
        '{"record_counts": {"claims_including_duplicates": 0}, "intentional_quality_issues": [1]}',
    ],
    "013": [
        '{"record_counts": 5, "intentional_quality_issues": {"duplicate_claim_rows": 1000}}',
        '{"intentional_quality_issues": {"duplicate_claim_rows": -1, "Made_Up": 0}}',
    ],
    "099": [
        '{"record_counts": {"claims_including_duplicates": 3},'
        ' "intentional_quality_issues": {"missing_diagnosis_code": 0}}'
    ],
}


def _random_patient(choice, patient_id: str, **overrides) -> dict:
    birth_dates = [
        date(1956, 1, 10),
        date(1956, 1, 1),
        date(1940, 2, 29),
        date(2027, 5, 5),
        None,
    ]
    enrollment_dates = [
        date(2020, 1, 1),
        date(2024, 12, 1),
        date(2024, 12, 2),
        date(2026, 1, 1),
        None,
    ]
    return patient(
        patient_id,
        date_of_birth=choice(birth_dates),
        gender=choice(["F", "M", "m", None]),
        state=choice(["CA", "CA", "ca", None]),
        enrollment_start_date=choice(enrollment_dates),
        risk_score=choice(RISKS),
        ingestion_timestamp_utc=choice(TIMES),
        **overrides,
    )


def _random_claim(choice, batch_id: str) -> dict:
    def add_random_offset(base_date: date, *offsets: int | None) -> date | None:
        offset = choice(offsets)
        return None if offset is None else base_date + timedelta(offset)

    unmatched_ids = [None, "p1", "nobody"] if batch_id == "023" else []
    base_date = choice(
        [date(2021, 1, 1), date(2024, 1, 1), date(2024, 12, 1), date(2025, 1, 1)]
    )
    base_date += timedelta(choice([0, 1, 2, 4, 30, 31, 33, 200]))
    return claim(
        f"C{choice(range(1500))}",
        patient_id=choice(PATIENTS[:-1] + PATIENTS[:2] * 5 + unmatched_ids),
        provider_id=choice(PROVIDERS[:-1] + PROVIDERS[:1] * 8 + unmatched_ids),
        payer=choice(["A", "a", None]),
        claim_type=choice(TYPES),
        service_date=add_random_offset(base_date, 0, 0, 0, 0, 0, None),
        admission_date=add_random_offset(base_date, 0, 0, -1, 3, None),
        discharge_date=add_random_offset(base_date, 0, 0, 1, 1, 2, 2, 40, -1, None),
        diagnosis_code=choice(CODES),
        diagnosis_description=choice(DESCRIPTIONS),
        procedure_code=choice(["X1", "X1", "X1", "x1", None]),
        billed_amount=choice([*AMOUNTS, *[10.0] * 10, -2000.0, INFINITY]),
        allowed_amount=choice([*AMOUNTS, 9e15]),
        paid_amount=choice([*AMOUNTS, -0.004, -INFINITY]),
        claim_status=choice(STATUSES),
        source_file_name=f"{batch_id}_{choice(range(5))}.csv",
        ingestion_timestamp_utc=choice(TIMES),
        batch_id=batch_id,
    )


def build_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of every raw table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    claims = [_random_claim(choice, choice(BATCHES)) for _ in range(1500)]
    claims += rng.sample(claims, 40)
    claims += [
        row | {"source_position": -row["source_position"]} for row in claims[:40]
    ]
    claims += [
        claim(batch_id="all invalid", paid_amount=-1.0),
        claim(batch_id="all valid"),
    ]
    rng.shuffle(claims)

    patients = [
        _random_patient(choice, patient_id, batch_id=choice(["007", "023"]))
        for patient_id in PATIENTS
    ]
    updates = [
        _random_patient(choice, choice([*PATIENTS[:12], "new"]), update_id=n)
        for n in range(60)
    ]
    updates += [*updates[:5], patients[15] | {"update_id": 60}]
    specialties = ["Primary Care"] * 4 + ["PRIMARY CARE", "All", None]
    return {
        "claims": claims,
        "patients": patients,
        "providers": [
            provider(
                provider_id, provider_name=choice(DESCRIPTIONS), specialty=specialty
            )
            for provider_id, specialty in zip(PROVIDERS, specialties * 2)
        ],
        "patient_updates": updates,
        "file_manifests": [
            manifest(manifest_json, batch_id, f"{batch_id}_{i}.csv")
            for batch_id, batch_manifests in MANIFESTS.items()
            for i, manifest_json in enumerate(batch_manifests)
        ],
        "diagnosis_codes": [
            {"diagnosis_code": code, "diagnosis_description": "Hypertension"}
            for code in ("I10", "E11", "J44")
        ],
    }

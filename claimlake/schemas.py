"""Explicit schemas for the stored tables.

Schemas are never inferred on read: inference requires an extra pass over the files, fails on an
empty table and parses the batch ID ``007`` as the integer 7.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def build_schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Extend ``base`` with ``columns``. An existing column keeps its position with the new type."""
    types = {field.name: field.dataType for field in base or ()} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields of ``schema``, in the order given."""
    return StructType([schema[name] for name in names])


# Claim fields supplied by the source system, excluding ingestion metadata.
CLAIM_CONTENT = build_schema(
    claim_id=STRING,
    patient_id=STRING,
    provider_id=STRING,
    payer=STRING,
    claim_type=STRING,
    service_date=DATE,
    admission_date=DATE,
    discharge_date=DATE,
    diagnosis_code=STRING,
    diagnosis_description=STRING,
    procedure_code=STRING,
    billed_amount=DOUBLE,
    allowed_amount=DOUBLE,
    paid_amount=DOUBLE,
    claim_status=STRING,
    place_of_service=STRING,
)
AMOUNT_COLUMNS = ("billed_amount", "allowed_amount", "paid_amount")

CLAIMS = build_schema(
    CLAIM_CONTENT,
    source_file_name=STRING,
    ingestion_timestamp_utc=TIMESTAMP,
    batch_id=STRING,
    source_position=LONG,
)
PATIENTS = build_schema(
    patient_id=STRING,
    date_of_birth=DATE,
    gender=STRING,
    state=STRING,
    enrollment_start_date=DATE,
    risk_score=DOUBLE,
    ingestion_timestamp_utc=TIMESTAMP,
    batch_id=STRING,
)
PROVIDERS = build_schema(
    provider_id=STRING,
    provider_name=STRING,
    specialty=STRING,
    state=STRING,
    synthetic_npi=STRING,
    ingestion_timestamp_utc=TIMESTAMP,
    batch_id=STRING,
)
PATIENT_UPDATES = build_schema(PATIENTS, update_id=LONG)
FILE_MANIFESTS = build_schema(
    source_file_name=STRING, batch_id=STRING, manifest_json=STRING
)
CLAIM_CSV_LINES = build_schema(line_id=LONG, source_file_name=STRING, line_text=STRING)
DIAGNOSIS_CODES = build_schema(diagnosis_code=STRING, diagnosis_description=STRING)

RAW_TABLES = {
    "claims": CLAIMS,
    "patients": PATIENTS,
    "providers": PROVIDERS,
    "patient_updates": PATIENT_UPDATES,
    "file_manifests": FILE_MANIFESTS,
    "claim_csv_lines": CLAIM_CSV_LINES,
    "diagnosis_codes": DIAGNOSIS_CODES,
}

BRONZE_TABLES = {
    name: build_schema(
        RAW_TABLES[name], source_batch_id=STRING, bronze_loaded_at_utc=TIMESTAMP
    )
    for name in ("claims", "patients", "providers")
}

SILVER_TABLES = {
    "claims": build_schema(
        BRONZE_TABLES["claims"],
        billed_amount=MONEY,
        allowed_amount=MONEY,
        paid_amount=MONEY,
        service_year=INT,
        service_month=INT,
        length_of_stay_days=INT,
        silver_processed_at_utc=TIMESTAMP,
    ),
    "quarantine_claims": build_schema(
        BRONZE_TABLES["claims"], quarantine_reason=STRING, quarantined_at_utc=TIMESTAMP
    ),
    "patients": build_schema(
        BRONZE_TABLES["patients"], silver_processed_at_utc=TIMESTAMP
    ),
    "providers": build_schema(
        BRONZE_TABLES["providers"], silver_processed_at_utc=TIMESTAMP
    ),
}

MONTHLY_KPIS = build_schema(
    service_year=INT,
    service_month=INT,
    claim_count=LONG,
    unique_patient_count=LONG,
    unique_provider_count=LONG,
    total_billed_amount=MONEY_TOTAL,
    total_allowed_amount=MONEY_TOTAL,
    total_paid_amount=MONEY_TOTAL,
    average_paid_amount=DOUBLE,
    inpatient_claim_count=LONG,
    average_length_of_stay_days=DOUBLE,
    paid_to_billed_ratio=DOUBLE,
)
PROVIDER_KPIS = build_schema(
    provider_id=STRING,
    claim_count=LONG,
    unique_patient_count=LONG,
    total_paid_amount=MONEY_TOTAL,
    average_paid_amount=DOUBLE,
    inpatient_claim_count=LONG,
    provider_name=STRING,
    specialty=STRING,
    state=STRING,
    paid_amount_per_claim=DOUBLE,
)
DIAGNOSIS_KPIS = build_schema(
    diagnosis_code=STRING,
    diagnosis_description=STRING,
    claim_count=LONG,
    unique_patient_count=LONG,
    total_paid_amount=MONEY_TOTAL,
    average_paid_amount=DOUBLE,
    inpatient_claim_count=LONG,
)
PATIENT_KPIS = build_schema(
    patient_id=STRING,
    claim_count=LONG,
    total_paid_amount=MONEY_TOTAL,
    average_paid_amount=DOUBLE,
    inpatient_claim_count=LONG,
    latest_service_date=DATE,
    date_of_birth=DATE,
    gender=STRING,
    state=STRING,
    risk_score=DOUBLE,
    age_years=INT,
    high_cost_flag=BOOLEAN,
)

GOLD_TABLES = {
    "monthly_cost_utilization": build_schema(
        MONTHLY_KPIS, gold_published_at_utc=TIMESTAMP
    ),
    "provider_performance": build_schema(
        PROVIDER_KPIS, gold_published_at_utc=TIMESTAMP
    ),
    "diagnosis_cost_utilization": build_schema(
        DIAGNOSIS_KPIS, gold_published_at_utc=TIMESTAMP
    ),
    "patient_utilization": build_schema(PATIENT_KPIS, gold_published_at_utc=TIMESTAMP),
}

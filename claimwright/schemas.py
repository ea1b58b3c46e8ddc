"""Schemas of the source datasets, and constants shared across pipeline layers."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

INGESTION_TIME_COLUMN = "ingestion_time"
LABEL_COLUMN = "denial_flag"

PRECHECK_TABLE = "precheck_claims"
MODEL_TABLE = "model_trees"
REASON_TABLE = "reason_catalog"
PRODUCTION_RUN_ID = "production"

# The label has two opposite encodings. Rule-based labels and models encode a denial as 0.
DENIED = 0
APPROVED = 1
# Raw claim outcomes and the wide table's decision encode a denial as 1.
RAW_DENIED_VALUE = 1

UNKNOWN_CODE = "UNKNOWN"
UNKNOWN_NAME = "Unknown"

# Feature columns, in the order that every model expects.
FEATURES = (
    "billing_ratio",
    "cost_diff",
    "high_cost_flag",
    "provider_claim_count",
    "provider_specialty_enc",
    "severity_score",
    "diag_claim_count",
    "diag_category_enc",
    "is_billed_missing",
    "is_proc_missing",
    "is_diag_missing",
    "claim_age_days",
)


@dataclass(frozen=True)
class Dataset:
    """A source dataset's raw table name, landing folder and schema."""

    table: str
    folder: str
    schema: StructType
    is_phi: bool = False

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def key(self) -> str:
        return self.columns[0]


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


CLAIMS = Dataset(
    table="claims",
    folder="claims",
    schema=_build_schema(
        claim_id=StringType(),
        patient_id=StringType(),
        provider_id=StringType(),
        diagnosis_code=StringType(),
        procedure_code=StringType(),
        billed_amount=DoubleType(),
        claim_date=StringType(),
        denial_flag=IntegerType(),
    ),
    is_phi=True,
)
PROVIDERS = Dataset(
    table="providers",
    folder="providers",
    schema=_build_schema(
        provider_id=StringType(),
        doctor_name=StringType(),
        specialty=StringType(),
        location=StringType(),
    ),
)
DIAGNOSES = Dataset(
    table="diagnoses",
    folder="diagnosis",
    schema=_build_schema(
        diagnosis_code=StringType(), category=StringType(), severity=StringType()
    ),
)
COSTS = Dataset(
    table="procedure_costs",
    folder="cost",
    schema=_build_schema(
        procedure_code=StringType(),
        average_cost=DoubleType(),
        expected_cost=DoubleType(),
        region=StringType(),
    ),
)
DATASETS = (CLAIMS, PROVIDERS, DIAGNOSES, COSTS)

"""Record layout: the twelve required fields, their kinds and business labels.

One frozen spec drives the read schema, the flat projection, validation, table DDL and
spreadsheet headers, so those stay in step when the layout changes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T


@dataclass(frozen=True)
class FieldSpec:
    name: str
    kind: str  # text, date, code, amount or list
    required: bool
    label: str
    path: str


@dataclass(frozen=True)
class RecordSpec:
    fields: tuple[FieldSpec, ...]

    @property
    def required(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.required)

    @property
    def amounts(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.required and f.kind == "amount")

    @property
    def texts(self) -> tuple[str, ...]:
        return tuple(f.name for f in self.fields if f.required and f.kind != "amount")

    @property
    def labels(self) -> dict[str, str]:
        return {f.name: f.label for f in self.fields}

    @staticmethod
    def from_rows(rows) -> "RecordSpec":
        """Builds a spec from rows shaped like the field_spec table (16 small rows)."""
        ordered = sorted(rows, key=lambda r: r["position"])
        return RecordSpec(tuple(
            FieldSpec(r["field_name"], r["value_kind"], bool(r["required"]),
                      r["display_label"], r["json_path"]) for r in ordered))


# The contract layout: field name, kind, required flag, display label, in business column order.
_DEFAULT_LAYOUT = [
    ("contract_id", "text", True, "Contract ID", "fields.contract_id"),
    ("client_name", "text", True, "Client Name", "fields.client_name"),
    ("effective_date", "date", True, "Effective Date", "fields.effective_date"),
    ("termination_date", "date", True, "Termination Date", "fields.termination_date"),
    ("plan_type", "code", True, "Plan Type", "fields.plan_type"),
    ("network_name", "text", True, "Network Name", "fields.network_name"),
    ("coverage_limit", "amount", True, "Coverage Limit (USD)", "fields.coverage_limit"),
    ("deductible", "amount", True, "Deductible (USD)", "fields.deductible"),
    ("copay", "amount", True, "Co-pay (USD)", "fields.copay"),
    ("region", "code", True, "Region", "fields.region"),
    ("broker", "text", True, "Broker", "fields.broker"),
    ("status", "code", True, "Status", "fields.status"),
    ("source_format", "code", False, "Source Format", "source_format"),
    ("extraction_status", "code", False, "Extraction Status", "extraction_status"),
    ("missing_fields", "list", False, "Missing Fields", "missing_fields"),
    ("run_id", "text", False, "Run ID", "run_id"),
]

DEFAULT_SPEC = RecordSpec(tuple(FieldSpec(*row) for row in _DEFAULT_LAYOUT))

REQUIRED_FIELDS: tuple[str, ...] = DEFAULT_SPEC.required
AMOUNT_FIELDS: tuple[str, ...] = DEFAULT_SPEC.amounts

# Trailing columns of the flat row, after the twelve fields.
FLAT_TAIL = ("source_format", "extraction_status", "missing_fields", "run_id",
             "source_file", "extracted_at")
FLAT_COLUMNS: tuple[str, ...] = REQUIRED_FIELDS + FLAT_TAIL


def fields_struct(spec: RecordSpec = DEFAULT_SPEC) -> T.StructType:
    """The twelve field values, all read as text so a quoted or dirty amount survives."""
    return T.StructType([T.StructField(n, T.StringType()) for n in spec.required])


def confidence_struct(spec: RecordSpec = DEFAULT_SPEC) -> T.StructType:
    return T.StructType([T.StructField(n, T.DoubleType()) for n in spec.required])


def record_schema(spec: RecordSpec = DEFAULT_SPEC) -> T.StructType:
    """Schema of one landed extraction record."""
    return T.StructType([
        T.StructField("file_name", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_format", T.StringType()),
        T.StructField("extracted_at", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("fields", fields_struct(spec)),
        T.StructField("field_confidence", confidence_struct(spec)),
        T.StructField("missing_fields", T.ArrayType(T.StringType())),
        T.StructField("extraction_status", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ])


def json_record_schema(spec: RecordSpec = DEFAULT_SPEC) -> T.StructType:
    """Schema for reading extraction JSON files; the file's own text carries no landed_at.

    Confidences are read as text so that a mistyped score cannot mark the record corrupt.
    """
    return T.StructType([
        T.StructField("run_id", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("source_format", T.StringType()),
        T.StructField("extracted_at", T.StringType()),
        T.StructField("model", T.StringType()),
        T.StructField("fields", fields_struct(spec)),
        T.StructField("field_confidence",
                      T.StructType([T.StructField(n, T.StringType()) for n in spec.required])),
        T.StructField("missing_fields", T.ArrayType(T.StringType())),
        T.StructField("extraction_status", T.StringType()),
        T.StructField("_corrupt_record", T.StringType()),
    ])


RUN_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("run_state", T.StringType()),
    T.StructField("triggered_by", T.StringType()),
    T.StructField("input_prefix", T.StringType()),
    T.StructField("note", T.StringType()),
])

DOCUMENT_SCHEMA = T.StructType([
    T.StructField("doc_path", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

REVIEW_SCHEMA = T.StructType([
    T.StructField("review_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("contract_id", T.StringType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("extracted_value", T.StringType()),
    T.StructField("corrected_value", T.StringType()),
    T.StructField("is_correct", T.BooleanType()),
    T.StructField("reviewer", T.StringType()),
    T.StructField("reviewed_at", T.TimestampType()),
])

FLAG_SCHEMA = T.StructType([
    T.StructField("flag_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("field_name", T.StringType()),
    T.StructField("flagged_at", T.TimestampType()),
    T.StructField("raised_by", T.StringType()),
])

LANDED_JSON_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

INVENTORY_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("zone", T.StringType()),
    T.StructField("length", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("owner", T.StringType()),
    T.StructField("replication", T.IntegerType()),
])

FIELD_SPEC_SCHEMA = T.StructType([
    T.StructField("field_name", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("json_path", T.StringType()),
    T.StructField("value_kind", T.StringType()),
    T.StructField("required", T.BooleanType()),
    T.StructField("display_label", T.StringType()),
])

TABLE_SCHEMAS = {
    "extraction_records": record_schema(),
    "extraction_runs": RUN_SCHEMA,
    "source_documents": DOCUMENT_SCHEMA,
    "field_reviews": REVIEW_SCHEMA,
    "storage_inventory": INVENTORY_SCHEMA,
    "field_spec": FIELD_SPEC_SCHEMA,
    "field_flags": FLAG_SCHEMA,
    "landed_json": LANDED_JSON_SCHEMA,
}

# Storage zones below one base URI.
ZONES = {
    "json": "extracted/json",
    "curated_parquet": "curated/parquet",
    "curated_csv": "curated/csv",
    "quarantine": "quarantine",
    "metrics": "logs/spark_metrics",
    "raw": "raw/contracts",
}

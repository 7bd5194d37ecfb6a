"""Runnable jobs: each takes a Spark session and the folder holding the tables.

These are the entry points a scheduler calls. Each reads whole tables with fixed
schemas and returns a DataFrame plan; writing jobs also write their outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vetline.operators.validation import curated, quarantined, tagged_records
from vetline.plans import reports
from vetline.sources import read_table
from vetline.sources.tables import table_path


def _records(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "extraction_records")


def _tagged(spark: SparkSession, base: str, keep=()) -> DataFrame:
    return tagged_records(_records(spark, base), keep=keep)


def count_curated(spark: SparkSession, base: str) -> DataFrame:
    """Q1: the number of curated (valid) records."""
    return reports.total_valid(curated(_tagged(spark, base)))


def count_valid_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Q2a: curated records as the 'Q2_valid' bucket."""
    return reports.bucket_count(curated(_tagged(spark, base)), "Q2_valid")


def count_quarantine_bucket(spark: SparkSession, base: str) -> DataFrame:
    """Q2b: quarantined records as the 'Q2_quarantine' bucket."""
    return reports.bucket_count(quarantined(_tagged(spark, base)), "Q2_quarantine")


def valid_vs_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Q2: valid and quarantined counts as one two-row result."""
    return reports.valid_vs_quarantine(_tagged(spark, base))


def curated_by_format(spark: SparkSession, base: str) -> DataFrame:
    """Q3: curated records per source format, by format."""
    return reports.count_by(curated(_tagged(spark, base)), "source_format", order="key")


def curated_by_region(spark: SparkSession, base: str) -> DataFrame:
    """Q4: curated records per region, largest first."""
    return reports.count_by(curated(_tagged(spark, base)), "region", order="count")


def curated_average_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Q5: mean coverage limit, deductible and copay of curated records."""
    return reports.average_amounts(curated(_tagged(spark, base)))


def curated_by_plan_type(spark: SparkSession, base: str) -> DataFrame:
    """Q6: curated records per plan type, largest first."""
    return reports.count_by(curated(_tagged(spark, base)), "plan_type", order="count")


def curated_sample(spark: SparkSession, base: str) -> DataFrame:
    """Q7: the first 20 curated records by contract id."""
    return reports.sample_extract(curated(_tagged(spark, base)))


def quarantine_detail(spark: SparkSession, base: str) -> DataFrame:
    """Q8: every quarantined record with its claimed missing fields."""
    return reports.quarantine_detail(quarantined(_tagged(spark, base)))


def curated_preview(spark: SparkSession, base: str) -> DataFrame:
    """Up to 20 full curated rows, by source file, contract id and landing file."""
    valid = curated(_tagged(spark, base, keep=("file_name",)))
    top = reports.preview(valid, ("source_file", "contract_id", "file_name"))
    return top.drop("file_name")


# Quality and validation views -------------------------------------------------------

def _plan(module: str):
    import importlib
    return importlib.import_module(f"vetline.plans.{module}")


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Four metric rows: total, valid, invalid and the success rate in percent."""
    return _plan("quality").run_metrics(_tagged(spark, base))


def quarantine_reasons(spark: SparkSession, base: str) -> DataFrame:
    """Per required field, invalid records in which it fails."""
    return _plan("quality").quarantine_reasons(_records(spark, base))


def quarantine_reason_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Per run and field, invalid records failing on that field."""
    return _plan("quality").quarantine_reason_matrix(_records(spark, base))


def missing_field_claims(spark: SparkSession, base: str) -> DataFrame:
    """Extractor missing-field claims against fields actually unfilled."""
    return _plan("quality").missing_field_claims(_records(spark, base))


def extractor_validator_agreement(spark: SparkSession, base: str) -> DataFrame:
    """Records per extractor status and validation verdict."""
    return _plan("quality").extractor_validator_agreement(_records(spark, base))


def model_version_quality(spark: SparkSession, base: str) -> DataFrame:
    """Validity and partial counts per extractor version."""
    return _plan("quality").model_version_quality(_records(spark, base))


def fill_rate_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Per-field fill rates per extractor version."""
    return _plan("quality").fill_rate_by_model(_records(spark, base))


def daily_extraction_volume(spark: SparkSession, base: str) -> DataFrame:
    """Records and valid records per extraction day."""
    return _plan("quality").daily_volume(_records(spark, base))


def amount_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    """Present amount texts that cannot be read as whole dollars."""
    return _plan("quality").amount_parse_failures(_records(spark, base))


def date_field_check(spark: SparkSession, base: str) -> DataFrame:
    """Curated records with unusable or inverted contract dates."""
    return _plan("quality").date_field_check(curated(_tagged(spark, base)))


def field_confidence_profile(spark: SparkSession, base: str) -> DataFrame:
    """Extractor confidence profile per field."""
    return _plan("quality").field_confidence_profile(_records(spark, base))


def low_confidence_fields(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Present values whose confidence is below the threshold."""
    return _plan("quality").low_confidence_fields(_records(spark, base), threshold)


def quality_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per run: counts, success and partial counts, records per format, fill rates."""
    return _plan("quality").quality_summary(_records(spark, base))


# Contract views ---------------------------------------------------------------------

def latest_extraction_per_contract(spark: SparkSession, base: str) -> DataFrame:
    """Each contract's latest landed extraction with its verdict."""
    return _plan("contracts").latest_extraction(_records(spark, base))


def duplicate_contract_ids(spark: SparkSession, base: str) -> DataFrame:
    """Contract ids on two or more curated records."""
    return _plan("contracts").duplicate_contract_ids(
        curated(_tagged(spark, base, keep=("file_name",))))


def amounts_by_region_and_plan(spark: SparkSession, base: str) -> DataFrame:
    """Curated amounts per region and plan type."""
    return _plan("contracts").amounts_by_region_and_plan(curated(_tagged(spark, base)))


def client_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Per client: curated contracts, records and coverage."""
    return _plan("contracts").client_portfolio(
        curated(_tagged(spark, base, keep=("file_name", "landed_at"))))


def broker_book(spark: SparkSession, base: str) -> DataFrame:
    """Per broker: clients, contracts and coverage of latest curated rows."""
    contracts = _plan("contracts")
    return contracts.broker_book(contracts.latest_curated(
        _records(spark, base), "broker", "client_name", "coverage_limit"))


def active_contracts_as_of(spark: SparkSession, base: str, as_of=None) -> DataFrame:
    """Contracts in force on a date by their latest curated extraction."""
    import datetime as dt
    contracts = _plan("contracts")
    latest = contracts.latest_curated(_records(spark, base), "client_name", "plan_type", "status",
                                      "effective_date", "termination_date")
    return contracts.active_as_of(latest, as_of or dt.date(2026, 1, 1))


def contracts_expiring_soon(spark: SparkSession, base: str, as_of=None,
                            days: int = 90) -> DataFrame:
    """Contracts whose term ends within `days` of a date."""
    import datetime as dt
    contracts = _plan("contracts")
    latest = contracts.latest_curated(_records(spark, base), "client_name", "broker", "status",
                                      "termination_date")
    return contracts.expiring_soon(latest, as_of or dt.date(2026, 1, 1), days)


def amount_outliers(spark: SparkSession, base: str) -> DataFrame:
    """Curated records whose coverage limit is far from their plan type's median."""
    return _plan("contracts").amount_outliers(
        curated(_tagged(spark, base, keep=("file_name",))))


def contract_extraction_history(spark: SparkSession, base: str) -> DataFrame:
    """Per contract: extraction count, runs, landing period and verdicts."""
    return _plan("contracts").extraction_history(_records(spark, base))


def contract_status_transitions(spark: SparkSession, base: str) -> DataFrame:
    """Business status changes between consecutive curated extractions."""
    return _plan("contracts").status_transitions(_records(spark, base))


def field_value_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Contracts whose repeated extractions disagree on a field."""
    return _plan("contracts").field_value_conflicts(_records(spark, base))


def reextraction_queue(spark: SparkSession, base: str) -> DataFrame:
    """Documents whose latest extraction is invalid, with the fields to fix."""
    return _plan("contracts").reextraction_queue(
        _records(spark, base), read_table(spark, base, "source_documents"))


def document_extraction_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Documents never extracted and records without a document."""
    return _plan("contracts").document_reconciliation(
        _records(spark, base), read_table(spark, base, "source_documents"))


# Deliveries, runs and reviews -------------------------------------------------------

def exact_duplicate_records(spark: SparkSession, base: str) -> DataFrame:
    """Records delivered more than once with identical content."""
    return _plan("deliveries").exact_duplicates(_records(spark, base))


def redelivered_files(spark: SparkSession, base: str) -> DataFrame:
    """Landing files that arrived with differing contents."""
    return _plan("deliveries").redelivered_files(_records(spark, base))


def late_landing_records(spark: SparkSession, base: str) -> DataFrame:
    """Records that landed more than a day after extraction."""
    return _plan("deliveries").late_landings(_records(spark, base))


def extraction_latency_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Extraction-to-landing delay per run."""
    return _plan("deliveries").latency_by_run(_records(spark, base))


def orphan_run_records(spark: SparkSession, base: str) -> DataFrame:
    """Records whose run is missing from the run log."""
    return _plan("runs").orphan_records(_records(spark, base),
                                        read_table(spark, base, "extraction_runs"))


def run_state_current(spark: SparkSession, base: str) -> DataFrame:
    """Each run's current state from the run log."""
    return _plan("runs").current_state(read_table(spark, base, "extraction_runs"))


def run_quality_trend(spark: SparkSession, base: str) -> DataFrame:
    """Validation quality per run with its start time."""
    return _plan("runs").quality_trend(_records(spark, base),
                                       read_table(spark, base, "extraction_runs"))


def review_coverage_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Records of each run that received a human review."""
    return _plan("runs").review_coverage(_records(spark, base),
                                         read_table(spark, base, "field_reviews"))


def review_accuracy_by_field(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed accuracy per field."""
    return _plan("reviews").accuracy_by_field(read_table(spark, base, "field_reviews"))


def reviewer_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Record fields judged differently by different reviews."""
    return _plan("reviews").disagreements(read_table(spark, base, "field_reviews"))


def corrected_extractions(spark: SparkSession, base: str) -> DataFrame:
    """Final value per reviewed record field after corrections."""
    return _plan("reviews").corrected_values(read_table(spark, base, "field_reviews"))


def reviewer_workload(spark: SparkSession, base: str) -> DataFrame:
    """Review volume, corrections and active period per reviewer."""
    return _plan("reviews").reviewer_workload(read_table(spark, base, "field_reviews"))


def confidence_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Reviewed correctness per field and confidence band."""
    return _plan("reviews").confidence_reliability(
        read_table(spark, base, "field_reviews"), _records(spark, base))


# Storage and documents --------------------------------------------------------------

def zone_listing(spark: SparkSession, base: str) -> DataFrame:
    """Data files per storage zone with their sizes."""
    return _plan("storage").data_files(read_table(spark, base, "storage_inventory"))


def zone_usage(spark: SparkSession, base: str) -> DataFrame:
    """File count and bytes per storage zone."""
    return _plan("storage").zone_usage(read_table(spark, base, "storage_inventory"))


def landing_file_health(spark: SparkSession, base: str) -> DataFrame:
    """Housekeeping debris per storage zone."""
    return _plan("storage").landing_health(read_table(spark, base, "storage_inventory"))


def storage_growth_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Files and bytes added per zone and month."""
    return _plan("storage").growth_by_month(read_table(spark, base, "storage_inventory"))


def document_size_profile(spark: SparkSession, base: str) -> DataFrame:
    """Raw document sizes per file extension."""
    return _plan("storage").document_size_profile(read_table(spark, base, "source_documents"))


# Estimates --------------------------------------------------------------------------

def approx_distinct_clients(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct clients per region among curated records."""
    return _plan("estimates").distinct_clients(curated(_tagged(spark, base)))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Estimated coverage limit quantiles per plan type."""
    return _plan("estimates").amount_quantiles(curated(_tagged(spark, base)))


def top_networks(spark: SparkSession, base: str) -> DataFrame:
    """The ten networks with the most extraction records."""
    return _plan("estimates").top_networks(_records(spark, base))


def sampled_fill_rate(spark: SparkSession, base: str) -> DataFrame:
    """Per-field fill rates from a 1% Bernoulli sample of records."""
    return _plan("estimates").sampled_fill_rate(_records(spark, base))


# Writing jobs -----------------------------------------------------------------------
# Outputs go below the shared folder the session names (see vetline.sinks.locations).

def _out(spark: SparkSession, job: str) -> str:
    from vetline.sinks.locations import job_root
    return job_root(spark, job)


def _source_out(spark: SparkSession, job: str, base: str) -> str:
    """Output folder of a job that keeps a table or progress for each source folder."""
    import hashlib
    return _out(spark, f"{job}/{hashlib.sha1(base.rstrip('/').encode()).hexdigest()[:12]}")


def validate_and_route_extractions(spark: SparkSession, base: str) -> DataFrame:
    """Validates every record, writes curated, quarantine and metrics outputs, registers
    the tables and returns the four metric rows."""
    return _plan("pipeline").validate_and_route(_records(spark, base),
                                                _out(spark, "validate_and_route"))


def validate_landed_json(spark: SparkSession, base: str) -> DataFrame:
    """Validates and routes the records in landed JSON files; returns all of them."""
    return _plan("pipeline").validate_landed_json(
        read_table(spark, base, "landed_json"), _source_out(spark, "validate_landed_json", base),
        db="vetline_landed")


def run_sla_breaches(spark: SparkSession, base: str) -> DataFrame:
    """Runs that landed late or failed validation more often than the service level allows."""
    return _plan("runs").sla_breaches(_records(spark, base))


def flag_review_turnaround(spark: SparkSession, base: str) -> DataFrame:
    """Every flagged field with the review that answered it."""
    return _plan("reviews").flag_turnaround(read_table(spark, base, "field_flags"),
                                            read_table(spark, base, "field_reviews"))


def catalog_report_run(spark: SparkSession, base: str) -> DataFrame:
    """Writes the routed outputs, then registers the tables over them and runs the nine
    standard reports in one plan."""
    pipeline = _plan("pipeline")
    out = _out(spark, "catalog_report_run")
    pipeline.validate_and_route(_records(spark, base), out)
    return pipeline.catalog_report_run(spark, out)


def raw_document_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lands the source documents in the raw-zone table."""
    return _plan("exports").ingest_raw(read_table(spark, base, "source_documents"),
                                       f"{_out(spark, 'raw_document_ingest')}/raw/contracts")


def quality_summary_export(spark: SparkSession, base: str) -> DataFrame:
    """Writes one quality-summary JSON object per run and returns them as read back."""
    return _plan("exports").export_quality_summary(
        _records(spark, base), f"{_out(spark, 'quality_summary_export')}/exports/quality_summary")


def flat_extract_csv_export(spark: SparkSession, base: str) -> DataFrame:
    """Writes every record as a flat CSV row for downstream users."""
    return _plan("exports").export_flat_csv(
        _records(spark, base), f"{_out(spark, 'flat_extract_csv_export')}/extracted/flat")


def business_extract_workbooks(spark: SparkSession, base: str) -> DataFrame:
    """Writes every record's business columns as workbooks per run; returns the manifest."""
    return _plan("exports").export_business_workbooks(
        _records(spark, base), f"{_out(spark, 'business_extract_workbooks')}/exports/workbooks")


def curated_contract_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merges each contract's latest valid record into the curated contract table."""
    return _plan("exports").upsert_curated_contracts(
        _records(spark, base), f"{_source_out(spark, 'curated_contract_upsert', base)}/curated/contracts")


def client_coverage_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Periods between a client's contracts in which none was in force."""
    return _plan("histories").coverage_gaps(_records(spark, base))


def contract_version_history(spark: SparkSession, base: str) -> DataFrame:
    """Brings the version history of all contracts up to date and returns it."""
    return _plan("histories").update_version_history(
        _records(spark, base), f"{_source_out(spark, 'contract_version_history', base)}/history")


def review_sample_plan(spark: SparkSession, base: str) -> DataFrame:
    """Plans and draws the values that reviewers should check; returns the plan."""
    return _plan("samples").plan_review_samples(
        _records(spark, base), read_table(spark, base, "field_reviews"),
        _source_out(spark, "review_sample_plan", base))


def golden_contract_record(spark: SparkSession, base: str) -> DataFrame:
    """The best value of every field of each contract."""
    return _plan("golden").golden_records(_records(spark, base),
                                          read_table(spark, base, "field_reviews"))


def field_drift_by_model(spark: SparkSession, base: str) -> DataFrame:
    """Fill rate, confidence and accuracy per field against the extractor's previous version."""
    return _plan("versions").field_drift(_records(spark, base),
                                         read_table(spark, base, "field_reviews"))


def json_to_business_sheet(spark: SparkSession, base: str) -> DataFrame:
    """Rows of the business sheet from the landed *.json files, in file-name order."""
    return _plan("sheets").business_sheet(read_table(spark, base, "landed_json"))


# Streaming jobs ---------------------------------------------------------------------
# Each streams the whole table, so part files that land there later are picked up by the
# next start; progress lives in a checkpoint kept per source folder.

def _stream_paths(spark: SparkSession, job: str, base: str):
    from vetline.streaming import StreamPaths
    root = _source_out(spark, job, base)
    return StreamPaths(f"{root}/output", f"{root}/checkpoint")


def _record_stream(spark: SparkSession, base: str):
    from vetline.streaming import record_stream, stream_location
    return record_stream(spark, *stream_location(spark, table_path(base, "extraction_records")))


def stream_validate_extractions(spark: SparkSession, base: str) -> DataFrame:
    """Validates records as they land, appending curated and quarantine rows."""
    from vetline.streaming import validate_stream
    return validate_stream(_record_stream(spark, base),
                           _stream_paths(spark, "stream_validate_extractions", base))


def stream_run_quality_windows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly landed, valid and invalid counts by landing time."""
    from vetline.streaming import run_quality_windows
    return run_quality_windows(_record_stream(spark, base),
                               _stream_paths(spark, "stream_run_quality_windows", base))


def stream_quarantine_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Runs whose quarantined share is too high once enough records arrived."""
    from vetline.streaming import quarantine_alerts
    return quarantine_alerts(_record_stream(spark, base),
                             _stream_paths(spark, "stream_quarantine_alerts", base))


def stream_latest_file_version(spark: SparkSession, base: str) -> DataFrame:
    """The latest delivery of each landing file."""
    from vetline.streaming import latest_file_versions
    return latest_file_versions(_record_stream(spark, base),
                                _stream_paths(spark, "stream_latest_file_version", base))


def stream_field_fill_windows(spark: SparkSession, base: str) -> DataFrame:
    """Daily fill rates of each required field by landing day."""
    from vetline.streaming import field_fill_windows
    return field_fill_windows(_record_stream(spark, base),
                              _stream_paths(spark, "stream_field_fill_windows", base))


def stream_raw_document_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Lands new raw documents in the raw-zone table as they appear."""
    from vetline.streaming import document_stream, raw_document_ingest, stream_location
    source = stream_location(spark, table_path(base, "source_documents"))
    return raw_document_ingest(document_stream(spark, *source),
                               _stream_paths(spark, "stream_raw_document_ingest", base))


# Entities ---------------------------------------------------------------------------

def broker_client_components(spark: SparkSession, base: str) -> DataFrame:
    """Brokers and clients grouped into books of business through curated contracts."""
    return _plan("entities").broker_client_components(curated(_tagged(spark, base)))


def client_name_resolution(spark: SparkSession, base: str) -> DataFrame:
    """Client name variants resolved into client entities."""
    return _plan("entities").client_name_resolution(_records(spark, base))


# Learning from reviews --------------------------------------------------------------

def confidence_calibration(spark: SparkSession, base: str) -> DataFrame:
    """Per field, the learned map from extractor confidence to probability correct."""
    return _plan("learning").confidence_calibration(
        read_table(spark, base, "field_reviews"), _records(spark, base))


def field_error_classifier(spark: SparkSession, base: str) -> DataFrame:
    """Judged reviews scored by a classifier of wrong values trained outside the holdout."""
    return _plan("learning").field_error_predictions(
        read_table(spark, base, "field_reviews"), _records(spark, base),
        model_dir=f"{_out(spark, 'field_error_classifier')}/models")


def review_correction_suggest(spark: SparkSession, base: str) -> DataFrame:
    """Suggested values for flagged fields, learned from earlier corrections."""
    return _plan("learning").correction_suggestions(read_table(spark, base, "field_reviews"))

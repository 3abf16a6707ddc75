"""Ingestion and export queries for CSV uploads, JSON documents, collections and keyed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, lit, substring_index

from hazeline.operators.panel import parse_readings
from hazeline.plans.corrections import CurrentReadings, InterpolatedReadings
from hazeline.plans.ingest import run_ingest
from hazeline.schema import RECORD_COLUMNS, RECORD_SCHEMA, SOURCE_NAMES
from hazeline.sources import documents, upload_audit, uploads
from hazeline.sources.collection import Collection
from hazeline.sources.csv_tables import SplitFolders, read_split, write_splits
from hazeline.sources.landing import land_files
from hazeline.sources.sorted_folder import read_with_row_numbers, write_sorted
from hazeline.sources.tables import read_table, read_repartitioned_table
from hazeline.workspace import new_scratch_path


def create_collection(spark: SparkSession) -> Collection:
    """Create an empty readings collection in the shared scratch directory."""
    return Collection(
        spark, new_scratch_path(spark, "store"), "air_quality", "readings"
    )


def stage_uploads(spark: SparkSession, data_dir: str) -> str:
    """Write uploads to a new landing directory. Original file names are not unique, so use names that sort by ID."""
    landing_dir = new_scratch_path(spark, "landing")
    file_name = format_string(
        "%016x_%d.csv", col("file_id").bitwiseXOR(-(2**63)), "file_id"
    )
    land_files(
        read_repartitioned_table(spark, data_dir, "csv_files"),
        file_name,
        "file_bytes",
        landing_dir,
    )
    return landing_dir


def staged_file_id() -> Column:
    """Extract ``file_id`` from the ``file`` path of an upload written by ``stage_uploads``."""
    # Avoid a regex, which would attempt a match at every digit of the full path for every row.
    file_name = substring_index("file", "/", -1)
    return (
        substring_index(substring_index(file_name, "_", -1), ".", 1)
        .cast("bigint")
        .alias("file_id")
    )


def read_uploaded_records(collection: Collection) -> DataFrame:
    """Read the records ingested from ``stage_uploads`` output, each with its source file ID."""
    return collection.read(f"file string, {RECORD_SCHEMA}").select(
        staged_file_id(), *RECORD_COLUMNS
    )


def stage_splits(spark: SparkSession, data_dir: str) -> SplitFolders:
    """Write the train and test tables to new CSV directories."""
    train_df, test_df = (
        read_table(spark, data_dir, name) for name in ("train_split", "test_split")
    )
    return write_splits(train_df, test_df, new_scratch_path(spark, "splits"))


def _load_parsed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return uploads.parse_files(
        read_repartitioned_table(spark, data_dir, "csv_files"), "file_id", "file_bytes"
    )


def csv_scan_latin1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records that ingestion would load from the uploads, without storing them."""
    return uploads.accepted_records(_load_parsed_uploads(spark, data_dir)).selectExpr(
        "file as file_id", *RECORD_COLUMNS
    )


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that ingestion would quarantine, with all rejection reasons so senders can fix them."""
    return uploads.rejected_files(
        _load_parsed_uploads(spark, data_dir)
    ).withColumnRenamed("file", "file_id")


def sanitize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the uploads' raw header names to sanitized column names."""
    return upload_audit.count_header_names(
        read_table(spark, data_dir, "csv_files"), "file_bytes"
    )


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit uploads for encoding problems, ragged rows, column name collisions and duplicate files."""
    return upload_audit.audit_files(
        read_repartitioned_table(spark, data_dir, "csv_files"), "file_id", "file_bytes"
    )


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each upload's schema, with sanitized column names, to expose schema drift between files."""
    return upload_audit.infer_column_types(
        read_repartitioned_table(spark, data_dir, "csv_files"), "file_id", "file_bytes"
    )


def ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the uploads into a new collection and return its records. Malformed files are quarantined."""
    collection = create_collection(spark)
    run_ingest(stage_uploads(spark, data_dir), collection)
    return read_uploaded_records(collection)


def document_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the exported JSON documents into a typed DataFrame. Malformed lines are quarantined."""
    scan_result = documents.scan_documents(
        read_repartitioned_table(spark, data_dir, "collection_dump")
    )
    create_collection(spark).quarantine.append(scan_result.broken)
    return scan_result.documents


def document_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the union of keys across the exported documents and identify which are numeric."""
    return documents.profile_keys(
        read_repartitioned_table(spark, data_dir, "collection_dump")
    )


def rows_to_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize readings to flat JSON documents with explicit nulls, write them as JSON Lines and return them."""
    documents_df = documents.to_documents(
        read_table(spark, data_dir, "readings"), SOURCE_NAMES, ["reading_id"]
    )
    documents.write_documents(documents_df, new_scratch_path(spark, "documents"))
    return documents_df


def document_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load readings into a collection, then append the late-arriving batch twice. Appends do not deduplicate."""
    collection = create_collection(spark)
    stored_df = read_table(spark, data_dir, "readings").selectExpr(
        "reading_id as source_id", *RECORD_COLUMNS
    )
    late_df = read_table(spark, data_dir, "late_readings").selectExpr(
        "update_id as source_id", *RECORD_COLUMNS
    )
    for load_no, batch_df in enumerate([stored_df, late_df, late_df]):
        collection.append(batch_df.withColumn("load_no", lit(load_no)))
    return collection.read(f"load_no int, source_id bigint, {RECORD_SCHEMA}")


def split_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both splits as CSV and read them back as the training job does."""
    train_df, test_df = (
        read_split(spark, path).select(lit(name).alias("split_name"), "*")
        for name, path in stage_splits(spark, data_dir)._asdict().items()
    )
    return train_df.unionByName(test_df)


def upsert_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving readings and return the latest record per city and timestamp."""
    table = CurrentReadings(spark, new_scratch_path(spark, "current-readings"))
    table.create(read_table(spark, data_dir, "readings"))
    table.merge(read_table(spark, data_dir, "late_readings"))
    return table.read()


def refresh_after_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the interpolated table, then refresh it incrementally for only the cities with late-arriving readings."""
    table = InterpolatedReadings(spark, new_scratch_path(spark, "interpolated"))
    table.create(read_table(spark, data_dir, "readings"))
    table.refresh(read_table(spark, data_dir, "late_readings"))
    return table.read()


def sort_entity_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings sorted by city and timestamp, and return each one's row number across the output files."""
    output_dir = new_scratch_path(spark, "sorted")
    write_sorted(
        parse_readings(read_table(spark, data_dir, "readings")),
        ["city", "observed_at", "reading_id"],
        output_dir,
    )
    return read_with_row_numbers(spark, output_dir).select(
        "reading_id", "city", "observed_at", "row_no"
    )

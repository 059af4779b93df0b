"""Schemas and readers for the ledger tables. Each table is ``<name>.parquet``, a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from ledgerfold.sources.files import escape_glob

INVOICE_FIELDS = ("legal_entity", "counter_party", "rating", "status", "value")
INVOICE_COLUMNS = ("invoice_id", *INVOICE_FIELDS)

# Column types for incoming CSV files. Unlike the ledger, these files may contain fractional values.
INVOICE_CSV_TYPES = {
    "invoice_id": "bigint",
    "legal_entity": "string",
    "counter_party": "string",
    "rating": "bigint",
    "status": "string",
    "value": "double",
}
TIER_CSV_TYPES = {"counter_party": "string", "tier": "bigint"}

_INVOICE = "invoice_id BIGINT, legal_entity STRING, counter_party STRING, rating BIGINT, status STRING, value BIGINT"
_TIER = "counter_party STRING, tier BIGINT"
_CSV_RECORD = "file_name STRING, line_no BIGINT, raw_line STRING"
_CHANGE_TIMES = "changed_at TIMESTAMP_NTZ, received_at TIMESTAMP_NTZ"

SCHEMAS = {
    "invoices": _INVOICE,
    "tiers": _TIER,
    "invoice_csv": _CSV_RECORD,
    "tier_csv": _CSV_RECORD,
    "invoice_bundles": (
        "bundle_id BIGINT, counter_party STRING, tier_list ARRAY<BIGINT>, invoice_list ARRAY<STRUCT<"
        "invoice_id: BIGINT, legal_entity: STRING, rating: BIGINT, status: STRING, value: BIGINT>>"
    ),
    "invoice_changes": f"change_id BIGINT, op STRING, {_INVOICE}, {_CHANGE_TIMES}",
    "tier_changes": f"change_id BIGINT, {_TIER}, {_CHANGE_TIMES}",
    "party_links": "counter_party STRING, parent_party STRING",
    "entity_tree": "legal_entity STRING, parent_entity STRING",
}

FILES_PER_BATCH_SETTING = "spark.ledgerfold.stream.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 10_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{escape_glob(data_dir)}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables and return them in the same order."""
    return [read_table(spark, data_dir, name) for name in names]


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's existing and newly arriving files with its declared schema."""
    # The file stream source rejects a single-file path but accepts a glob that matches one file.
    return (
        file_stream(spark)
        .schema(SCHEMAS[name])
        .parquet(f"{escape_glob(data_dir)}/{{{name}.parquet}}")
    )


def file_stream(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader limited to ``spark.ledgerfold.stream.filesPerBatch`` files per micro-batch."""
    max_files = spark.conf.get(FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH))
    return spark.readStream.option("maxFilesPerTrigger", max_files)

"""Merge delivered tier files into a stored tier table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from ledgerfold.catalog import job
from ledgerfold.plans.figures import PARTY, TIER
from ledgerfold.plans.tier_lookup import get_min_tiers
from ledgerfold.sources.csv_records import (
    RECORD_KEY,
    parse_archived_records,
    layout_reject_reason,
)
from ledgerfold.sources.csv_types import (
    filter_accepted,
    filter_rejected,
    parse_typed_records,
)
from ledgerfold.sources.scratch import materialize, new_scratch_path
from ledgerfold.sources.stored import BatchTable, KeyedTable
from ledgerfold.sources.tables import SCHEMAS, TIER_CSV_TYPES, read_tables

_SCHEMA = "counter_party STRING, tier BIGINT, source STRUCT<file_name: STRING, line_no: BIGINT>"


class TierTable:
    """One tier per counterparty, stored under ``path`` together with a ``quarantine`` of rejected records.

    Each tier tracks its source record. The greatest file name, then line number, wins, so merging a file
    again or out of order never overwrites newer data.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._quarantine = BatchTable(
            spark, f"{path}/quarantine", f"{SCHEMAS['tier_csv']}, reject_reason STRING"
        )
        self._rows = KeyedTable(spark, f"{path}/tiers", _SCHEMA, [PARTY])

    def initialise(self, tiers: DataFrame) -> None:
        """Initialise the table with each counterparty's minimum tier. Subsequent calls are no-ops."""
        self._rows.initialise(get_min_tiers(tiers))

    def read(self) -> DataFrame:
        """Return the current ``tier`` of each ``counter_party``."""
        return self._rows.read().select(PARTY, TIER)

    def merge(self, records: DataFrame) -> DataFrame:
        """Upsert tier CSV records. Returns every counterparty's ``old_tier``, ``tier`` and ``outcome``."""
        batch_id = self._rows.next_batch_id()
        validated = materialize(_validate(records))
        self._quarantine.append(
            self._quarantine.unseen(filter_rejected(validated), RECORD_KEY)
        )

        latest_record = expr(
            "max(struct(struct(file_name, line_no) AS source, tier)) AS offer"
        )
        incoming = filter_accepted(validated).groupBy(PARTY).agg(latest_record)
        existing = self._rows.read().selectExpr(
            PARTY, "tier AS old_tier", "source", "true AS existed"
        )
        updates = incoming.join(existing, PARTY, "left").filter(
            "source IS NULL OR offer.source > source"
        )
        self._rows.upsert(updates.select(PARTY, "offer.*"), batch_id)

        upserted = self._rows.read_batch(batch_id).selectExpr(PARTY, "tier AS new_tier")
        return existing.join(upserted, PARTY, "full").selectExpr(
            PARTY,
            "old_tier",
            "coalesce(new_tier, old_tier) AS tier",
            """CASE WHEN existed IS NULL THEN 'inserted'
                    WHEN coalesce(new_tier, old_tier) <=> old_tier THEN 'unchanged'
                    ELSE 'updated' END AS outcome""",
        )


@job
def merge_tier_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the delivered tier files into a ``TierTable`` at ``output_dir``; return the outcome per counterparty."""
    tiers, archive = read_tables(spark, data_dir, "tiers", "tier_csv")
    table = TierTable(spark, output_dir or new_scratch_path(spark))
    table.initialise(tiers)
    return table.merge(parse_archived_records(archive, list(TIER_CSV_TYPES)))


def _validate(records: DataFrame) -> DataFrame:
    content_reject_reason = expr(
        "CASE WHEN counter_party IS NULL THEN 'key' WHEN tier IS NULL THEN 'number' END"
    )
    typed = parse_typed_records(records, TIER_CSV_TYPES, layout_reject_reason())
    return typed.withColumn(
        "reject_reason", coalesce("reject_reason", content_reject_reason)
    )

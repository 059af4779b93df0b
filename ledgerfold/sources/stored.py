"""Parquet tables that jobs write incrementally in batches.

Each batch is written to a staging directory and then renamed into place, so writes are atomic and retries
are idempotent. Like streaming checkpoints, this requires a file system with atomic renames and
a single writer per table. Committed files are never rewritten or deleted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.types import LongType, StructField, StructType

from ledgerfold.operators.joins import join_lookup
from ledgerfold.operators.key_filter import possibly_in, surely_not_in
from ledgerfold.operators.measures import Measure, reaggregate
from ledgerfold.operators.pruning import build_pushdown_filter, compute_key_stats
from ledgerfold.operators.skew import fits_broadcast
from ledgerfold.sources.files import Folder, escape_glob
from ledgerfold.sources.scratch import materialize

BATCH = "batch"
INITIAL_BATCH = -1
# Lookups read whole Parquet pages, so keep pages small.
_PAGE_ROWS = 2000


class BatchTable:
    """An append-only table, partitioned into directories named ``batch=<id>``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str
    ) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def batch_ids(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        return sorted(
            int(name.partition("=")[2]) for name in self._folder.names(f"{BATCH}=*")
        )

    def append(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> int:
        """Write ``df`` as ``batch_id`` (default: the next id) unless that batch exists, and return the id."""
        df = df.select(*self.schema.names)
        if df.schema.simpleString() != self.schema.simpleString():
            raise TypeError(
                f"{self._folder.path} holds {self.schema.simpleString()}, not {df.schema.simpleString()}"
            )
        committed_ids = self.batch_ids()
        if batch_id is None:
            batch_id = max(committed_ids, default=INITIAL_BATCH) + 1
        if batch_id not in committed_ids:
            with self._folder.staging() as staging:
                writer = df.write.partitionBy(*partition_by).option(
                    "parquet.page.row.count.limit", _PAGE_ROWS
                )
                writer.parquet(f"{staging.path}/rows")
                self._folder.move_in(f"{staging.path}/rows", f"{BATCH}={batch_id}")
        return batch_id

    def unseen(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Deduplicate ``df`` and drop keys already stored. Keys must be non-null, and rows sharing a key identical.

        Only the range of the first key covered by ``df`` is scanned, which is cheap if that key increases over time.
        """
        if not self.batch_ids():
            return df.distinct()
        min_key, max_key = df.agg(F.min(keys[0]), F.max(keys[0])).first()
        existing_df = self.read().filter(col(keys[0]).between(min_key, max_key))
        return df.distinct().join(existing_df, list(keys), "anti")

    def read(
        self, batch_ids: Sequence[int] | None = None, with_batch: bool = False
    ) -> DataFrame:
        """Read the given batches, or all batches by default."""
        selected_ids = self.batch_ids() if batch_ids is None else batch_ids
        paths = [
            f"{escape_glob(self._folder.path)}/{BATCH}={batch_id}"
            for batch_id in selected_ids
        ]
        schema = StructType([*self.schema, StructField(BATCH, LongType())])
        if paths:
            df = (
                self._spark.read.schema(schema)
                .option("basePath", self._folder.path)
                .parquet(*paths)
            )
        else:
            df = self._spark.createDataFrame([], schema).limit(0)
        return df.select(*self.schema.names, *([BATCH] if with_batch else []))

    def read_latest(self) -> DataFrame:
        """Read only the latest batch, for tables in which each batch is a full snapshot."""
        return self.read(self.batch_ids()[-1:])


class KeyedTable:
    """A merge-on-read table in which each batch replaces all earlier rows for the keys it contains.

    An upsert writes only its own rows, and readers merge the updates with the latest snapshot. A new snapshot
    is taken after ``snapshot_every`` updates. Rows that fail the SQL predicate ``live`` are tombstones for their key.
    Rows are clustered by the first key, so lookups skip files and pages that cannot contain the requested keys.
    When the updated or requested keys are too many to broadcast, a key filter keeps other rows out of the shuffle.
    ``unique`` hints that no batch has duplicate keys, which skips hot key detection. It does not affect results.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        live: str = "true",
        snapshot_every: int = 20,
        unique: bool = False,
    ) -> None:
        self._keys = tuple(keys)
        self._live = live
        self._snapshot_every = snapshot_every
        self._unique = unique
        self._snapshots = BatchTable(spark, f"{path}/snapshots", schema)
        self._updates = BatchTable(spark, f"{path}/updates", schema)

    def initialise(self, df: DataFrame) -> None:
        """Write the initial snapshot, filling missing columns with nulls, unless the table already has content."""
        if not self.has_content():
            missing_fields = [
                field
                for field in self._snapshots.schema
                if field.name not in df.columns
            ]
            null_columns = {
                field.name: lit(None).cast(field.dataType) for field in missing_fields
            }
            self._take_snapshot(df.withColumns(null_columns), INITIAL_BATCH)

    def has_content(self) -> bool:
        """Return whether the table has any snapshot or update."""
        return bool(self._snapshots.batch_ids() or self._updates.batch_ids())

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been upserted."""
        return batch_id in self._updates.batch_ids()

    def next_batch_id(self) -> int:
        """Return the batch id for the next upsert."""
        return max(self._updates.batch_ids(), default=INITIAL_BATCH) + 1

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch. Ids start at 0 and must increase; an already committed batch is ignored."""
        if batch_id < self.next_batch_id() and not self.has_batch(batch_id):
            raise ValueError(
                f"batch ids must rise: got {batch_id}, expected {self.next_batch_id()} or more"
            )
        self._updates.append(df.sortWithinPartitions(self._keys[0]), batch_id)
        _, update_ids = self._layers(batch_id)
        if len(update_ids) >= self._snapshot_every:
            self._take_snapshot(self.read(batch_id), batch_id)

    def accumulate(
        self, summary: DataFrame, measures: Sequence[Measure], batch_id: int
    ) -> None:
        """Merge a batch's aggregates with the stored measures for the same keys and upsert the result."""
        previous_df = self.lookup(summary, batch_id - 1)
        self.upsert(
            reaggregate(previous_df.unionByName(summary), self._keys, measures),
            batch_id,
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows written by a single upsert."""
        return self._updates.read([batch_id])

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table state, or the state after batch ``as_of``."""
        snapshot_ids, update_ids = self._layers(as_of)
        base = self._snapshots.read(snapshot_ids, with_batch=True)
        updates = self._updates.read(update_ids, with_batch=True)
        all_versions = base.union(updates)
        latest_batches = self._newest(updates)
        if len(snapshot_ids) + len(update_ids) <= 1:
            return self._live_rows(all_versions)
        if not snapshot_ids or fits_broadcast(latest_batches):
            return self._live_rows(
                self._not_replaced(all_versions, latest_batches, all_versions)
            )
        n_keys = updates.count()
        candidate_df = possibly_in(base, updates, self._keys, n_keys)
        unchanged_df = surely_not_in(base, updates, self._keys, n_keys)
        return self._live_rows(
            unchanged_df.union(
                self._not_replaced(
                    candidate_df.union(updates), latest_batches, all_versions
                )
            )
        )

    def lookup(
        self, keys_df: DataFrame, as_of: int | None = None, where: str = "true"
    ) -> DataFrame:
        """Read the rows that match ``keys_df`` and satisfy the SQL predicate ``where``.

        ``keys_df`` must contain the first key column, may omit the others, and is evaluated more than once.
        The result is valid only within the enclosing ``scratch_scope``.
        """
        keys = [key for key in self._keys if key in keys_df.columns]
        key_stats = compute_key_stats(keys_df, self._keys[0])
        keys_df, pushdown_filter = keys_df.select(*keys), build_pushdown_filter(
            keys_df, self._keys[0], key_stats
        )
        snapshot_ids, update_ids = self._layers(as_of)
        updates = self._updates.read(update_ids, with_batch=True).filter(
            pushdown_filter
        )
        df = (
            self._snapshots.read(snapshot_ids, with_batch=True)
            .filter(pushdown_filter)
            .union(updates)
            .filter(where)
        )
        latest_batches = self._newest(updates)
        needs_merge = len(snapshot_ids) + len(update_ids) > 1
        # A full key's current rows are all in one batch, so a single join finds them and drops superseded rows.
        join_on_batch = needs_merge and len(keys) == len(self._keys)
        lookup_df = (
            self._last_batches(keys_df, updates, snapshot_ids)
            if join_on_batch
            else keys_df.distinct()
        )
        # Equal keys of different types hash differently, so the key filter is only safe when the types match.
        if (
            not (fits_broadcast(lookup_df) and fits_broadcast(latest_batches))
            and keys_df.dtypes == df.select(*keys).dtypes
        ):
            df = self._candidates(df, keys_df, keys, key_stats.rows)
        current_df = (
            self._not_replaced(df, latest_batches, df)
            if needs_merge and not join_on_batch
            else df
        )
        return self._live_rows(
            self._join(current_df, lookup_df, lookup_df.columns, "semi", df)
        )

    def _candidates(
        self, df: DataFrame, keys_df: DataFrame, keys: Sequence[str], n_keys: int
    ) -> DataFrame:
        """Apply a key filter and materialize the result so hot key detection does not rescan the excluded rows."""
        filtered_df = possibly_in(df, keys_df, keys, n_keys)
        # With too many keys for a filter, every row passes and materializing would save nothing.
        return (
            filtered_df
            if self._unique or filtered_df is df
            else materialize(filtered_df)
        )

    def _last_batches(
        self, keys_df: DataFrame, updates: DataFrame, snapshot_ids: Sequence[int]
    ) -> DataFrame:
        """Return each requested key with the batch id of its latest update, falling back to the snapshot id."""
        snapshot_id = max(snapshot_ids, default=INITIAL_BATCH)
        requested_df = keys_df.withColumns(
            {BATCH: lit(snapshot_id), "_wanted": lit(True)}
        )
        combined_df = requested_df.union(updates.select(*self._keys, BATCH, lit(False)))
        latest_batches = combined_df.groupBy(*self._keys).agg(
            F.max(BATCH).alias(BATCH), F.max("_wanted").alias("_wanted")
        )
        return latest_batches.filter("_wanted").drop("_wanted")

    def _join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str,
        source_df: DataFrame,
    ) -> DataFrame:
        """Run ``join_lookup``, detecting hot keys in ``source_df`` unless the table has unique keys."""
        return join_lookup(
            df,
            lookup_df,
            keys,
            how,
            taken_from=source_df.limit(0) if self._unique else source_df,
        )

    def _take_snapshot(self, df: DataFrame, batch_id: int) -> None:
        # Salt with the partition id so a hot key can span several range partitions.
        partitioned_df = df.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(self._keys[0], "_origin")
        self._snapshots.append(
            partitioned_df.sortWithinPartitions(self._keys[0]), batch_id
        )

    def _newest(self, updates: DataFrame) -> DataFrame:
        return updates.groupBy(*self._keys).agg(F.max(BATCH).alias("_newest"))

    def _not_replaced(
        self, df: DataFrame, latest_batches: DataFrame, source_df: DataFrame
    ) -> DataFrame:
        joined_df = self._join(df, latest_batches, self._keys, "left", source_df)
        return joined_df.filter(f"_newest IS NULL OR _newest = {BATCH}").drop("_newest")

    def _live_rows(self, df: DataFrame) -> DataFrame:
        return df.filter(self._live).drop(BATCH)

    def _layers(self, as_of: int | None) -> tuple[list[int], list[int]]:
        """Return the batch ids of the latest snapshot, if any, and of subsequent updates, up to ``as_of``."""

        def get_visible_ids(table: BatchTable) -> list[int]:
            return [
                batch_id
                for batch_id in table.batch_ids()
                if as_of is None or batch_id <= as_of
            ]

        snapshot_ids = get_visible_ids(self._snapshots)[-1:]
        snapshot_id = max(snapshot_ids, default=INITIAL_BATCH)
        return snapshot_ids, [
            batch_id
            for batch_id in get_visible_ids(self._updates)
            if batch_id > snapshot_id
        ]


def write_batch(
    df: DataFrame,
    path: str,
    batch_id: int | None = None,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Append ``df`` to the ``BatchTable`` at ``path`` and read back the committed batch."""
    table = BatchTable(df.sparkSession, path, df.schema)
    return table.read([table.append(df, batch_id, partition_by)])


def read_last_run(spark: SparkSession, path: str) -> DataFrame:
    """Read a batch job's latest output at ``path``, such as its quarantine. Earlier runs stay in sibling partitions."""
    batch_ids = BatchTable(spark, path, StructType()).batch_ids()
    if not batch_ids:
        raise FileNotFoundError(f"no run has stored anything at {path}")
    return spark.read.parquet(f"{escape_glob(path)}/{BATCH}={batch_ids[-1]}")

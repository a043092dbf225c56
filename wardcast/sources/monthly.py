"""A Parquet table with atomic updates, partitioned by month and by hash bucket of a key.

Overwriting partitions in place would lose data if a job failed midway, and would leave a stale partition behind once
all its rows were deleted. Updates are therefore copy-on-write: changed partitions go to a new directory, and then a
versioned manifest is committed that maps each partition to its current directory. Files are never deleted.

    <path>/months/write_id=<id>/period=<yyyy-MM>/bucket=<number>/*.parquet
    <path>/manifests/<version>.json
"""

import uuid
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardcast.schema import to_ddl, quote_identifier
from wardcast.sources.folder import Folder, Manifests

# Spark's directory name for a null partition value.
_NULL_PERIOD_PARTITION = "__HIVE_DEFAULT_PARTITION__"

type Partition = tuple[str, int]


class MonthlyTable:
    """A table partitioned by `period` ('yyyy-MM'). Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._months = f"{path}/months"
        self._manifests = Manifests(spark, path)
        if "files" in self._manifests.current:
            raise ValueError(
                f"The table at {path} has the layout of an earlier version, and must be built again"
            )
        self.key, self.n_buckets = self._manifests.current.get("buckets", (None, 1))

    @property
    def version(self) -> int:
        return self._manifests.version

    @property
    def folders(self) -> dict[str, dict[str, str]]:
        """The current write ID of each non-empty partition, keyed by period and then bucket."""
        return self._manifests.current.get("folders", {})

    @property
    def notes(self) -> dict:
        """Custom metadata that writers have recorded with their commits."""
        return self._manifests.current.get("notes", {})

    def exists(self) -> bool:
        return self.version > 0

    def partitions(
        self, periods: Collection[str | None] | None = None
    ) -> set[Partition]:
        """Return the non-empty partitions in the given months (all months by default)."""
        months = (
            self.folders
            if periods is None
            else {period or _NULL_PERIOD_PARTITION for period in periods}
        )
        return {
            (period, int(bucket))
            for period in months
            for bucket in self.folders.get(period, ())
        }

    def partitions_of(self, rows: DataFrame) -> dict[Partition, int]:
        """Count the given rows by target partition."""
        counts = self._with_bucket(rows).groupBy("period", "bucket").count().collect()
        return {
            (period or _NULL_PERIOD_PARTITION, bucket): n
            for period, bucket, n in counts
        }

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the given months (all months by default)."""
        return self.read_partitions(self.partitions(periods))

    def read_partitions(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing or scanning any others."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been published at {self.path}")
        columns = self._manifests.current["columns"]
        if not (
            folders := sorted(
                map(self._folder_of, self.partitions().intersection(partitions))
            )
        ):
            return self._spark.createDataFrame([], to_ddl(columns)).limit(0)
        schema = f"{to_ddl(columns)}, write_id string, bucket int"
        reader = self._spark.read.schema(schema).option("basePath", self._months)
        return reader.parquet(
            *(f"{self._months}/{folder}" for folder in folders)
        ).selectExpr(*map(quote_identifier, columns))

    def write(
        self, rows: DataFrame, replace_periods: Collection[str] = (), **notes
    ) -> None:
        """Like `write_partitions`, but take whole months to replace."""
        self.write_partitions(rows, self.partitions(replace_periods), **notes)

    def write_partitions(
        self, rows: DataFrame, replace_partitions: Collection[Partition], **notes
    ) -> None:
        """Atomically overwrite the partitions in `rows`, drop any others in `replace_partitions` and record `notes`."""
        self.write_spread(
            self._with_bucket(rows).hint("rebalance", "period", "bucket"),
            replace_partitions,
            **notes,
        )

    def spread_by_range(self, rows: DataFrame, key: str, n_tasks: int) -> DataFrame:
        """Add `bucket` and range-partition for `write_spread`. Large months span many tasks without splitting a key."""
        return self._with_bucket(rows).repartitionByRange(
            n_tasks, "period", "bucket", key
        )

    def write_spread(
        self, rows: DataFrame, replace_partitions: Collection[Partition], **notes
    ) -> None:
        """Like `write_partitions`, for rows that already have a `bucket` column and are shuffled by partition."""
        write_id = uuid.uuid4().hex
        partition_cols = ("period", "bucket")
        # Sorting by key lets merge lookups skip most row groups using Parquet min/max statistics.
        sort_cols = (*partition_cols, self.key) if self.key else partition_cols
        rows.sortWithinPartitions(*sort_cols).write.partitionBy(
            *partition_cols
        ).parquet(f"{self._months}/write_id={write_id}")
        folders = {}
        for period, bucket in self.partitions().difference(replace_partitions):
            folders.setdefault(period, {})[str(bucket)] = self.folders[period][
                str(bucket)
            ]
        for partition_path in Folder(self._spark, self._months).paths(
            f"write_id={write_id}/period=*/bucket=*"
        ):
            _, period, bucket = (
                segment.partition("=")[2] for segment in partition_path.split("/")
            )
            folders.setdefault(period, {})[bucket] = write_id
        layout = {
            "columns": dict(rows.drop("bucket").dtypes),
            "buckets": [self.key, self.n_buckets],
        }
        self._manifests.publish(
            layout | {"folders": folders, "notes": self.notes | notes}
        )

    def bucket_by(self, key: str, n_buckets: int) -> None:
        """Split each month into `n_buckets` buckets by the hash of `key`, rewriting the table if it exists."""
        if n_buckets < 1:
            raise ValueError(f"A table needs one bucket or more, not {n_buckets}")
        self.key, self.n_buckets = key, n_buckets
        if self.exists():
            self.write_partitions(self.read(), self.partitions())

    def refresh_from(
        self, source: "MonthlyTable", summarize: Callable[[DataFrame], DataFrame]
    ) -> list[str]:
        """Incrementally refresh this table as a monthly summary of `source` and return the recomputed months."""
        previous = self.notes.get("source_folders", {})
        current = source.folders
        stale_periods = sorted(
            period
            for period in previous | current
            if previous.get(period) != current.get(period)
        )
        if stale_periods or not self.exists():
            self.write(
                summarize(source.read(stale_periods)),
                stale_periods,
                source_folders=current,
            )
        return stale_periods

    def superseded_folders(self) -> list[str]:
        """List unreferenced directories from earlier versions and aborted writes, for a retention job to delete."""
        existing = set(
            Folder(self._spark, self._months).paths("write_id=*/period=*/bucket=*")
        )
        return sorted(
            f"{self._months}/{name}"
            for name in existing.difference(map(self._folder_of, self.partitions()))
        )

    def _folder_of(self, partition: Partition) -> str:
        period, bucket = partition
        return f"write_id={self.folders[period][str(bucket)]}/period={period}/bucket={bucket}"

    def _with_bucket(self, rows: DataFrame) -> DataFrame:
        bucket = F.pmod(F.xxhash64(self.key), self.n_buckets) if self.key else F.lit(0)
        return rows.withColumn("bucket", bucket.cast("int"))


def repartition_by_month(rows: DataFrame) -> DataFrame:
    """Rebalance by month for a partitioned write, avoiding small files while splitting skewed months across tasks."""
    return rows.hint("rebalance", "period")

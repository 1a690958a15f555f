"""Deduplication state for streams, stored as a table of keys partitioned by event date.

A watermark would drop late rows, while streaming state without one grows unbounded and shuffles
all duplicates of a key to one task. Duplicates share the same event time, so a micro-batch lists
and reads only the partitions for its own dates, however long the stream has been running.
"""

import uuid
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchcast.functions.times import to_utc_date
from pitchcast.session import limit, map_concurrently
from pitchcast.sources import files


class SeenKeyStore:
    """Stores processed keys. Each micro-batch adds a ``part`` directory to its date partitions.

    Once this run has written ``foldWidth`` parts at one level of a partition, they are compacted
    into one part at the next level. Duplicate keys are harmless, so interrupted compaction is safe.
    """

    def __init__(self, spark: SparkSession, path: str, key: str, event_time: str):
        self._spark = spark
        self._path = path
        self._key = key
        self._event_time = event_time
        self._own_parts: dict[tuple[str, int], list[str]] = defaultdict(list)

    def before(self, batch_id: int, df: DataFrame) -> DataFrame | None:
        """Return keys from earlier micro-batches for the dates in ``df``, or None if all are new.

        Keys written by an interrupted attempt at this micro-batch are excluded.
        """
        partition_paths = self._day_folders(df) if batch_id else []
        if not (
            existing_paths := [
                path for path in partition_paths if files.exists(self._spark, path)
            ]
        ):
            return None
        return self._read(existing_paths).filter(F.col("batch_no") < batch_id)

    def add(self, batch_id: int, df: DataFrame) -> None:
        """Record the keys of a micro-batch."""
        part_id = uuid.uuid4().hex
        keys = df.select(self._key, to_utc_date(self._event_time).alias("day"))
        # Rebalance to split a large date partition across tasks and write few files for small ones.
        keys = keys.hint("rebalance", "day")
        keys = keys.withColumns(
            {"batch_no": F.lit(batch_id).cast("bigint"), "part": F.lit(part_id)}
        )
        keys.write.partitionBy("day", "part").parquet(self._path, mode="append")
        partition_paths = self._day_folders(df)
        for path in partition_paths:
            self._own_parts[path, 0].append(f"{path}/part={part_id}")
        self._fold(partition_paths)

    def _fold(self, partition_paths: Sequence[str]) -> None:
        width, level = max(limit(self._spark, "foldWidth"), 2), 0
        while to_compact := [
            (path, level)
            for path in partition_paths
            if len(self._own_parts[path, level]) >= width
        ]:
            map_concurrently(self._spark, lambda args: self._merge(*args), to_compact)
            level += 1

    def _merge(self, partition_path: str, level: int) -> None:
        part_paths = self._own_parts.pop((partition_path, level))
        merged_path = f"{partition_path}/part={uuid.uuid4().hex}"
        self._read(part_paths).hint("rebalance").write.parquet(merged_path)
        self._own_parts[partition_path, level + 1].append(merged_path)
        for part_path in part_paths:
            files.remove_dir(self._spark, part_path)

    def _day_folders(self, df: DataFrame) -> list[str]:
        days = df.select(to_utc_date(self._event_time)).dropna().distinct().collect()
        return [f"{self._path}/day={day}" for (day,) in days]

    def _read(self, paths: Sequence[str]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._key} bigint, batch_no bigint")
        return reader.parquet(*paths, recursiveFileLookup=True)

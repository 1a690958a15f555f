"""Many-to-one joins that handle lookup tables of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from pitchcast.session import checkpoint, limit

# Salt only the hottest keys to bound the size of the hot key broadcast. All other keys go
# through the same join unsalted.
MAX_SALTED_KEYS = 500_000
_BYTES_PER_VALUE = 16


class LookupTable:
    """A checkpointed lookup table with unique ``join_keys``.

    It is broadcast if its estimated size fits within ``broadcastBytes``. Otherwise both sides of
    the join are shuffled, with hot keys salted across as many tasks as they need.
    """

    def __init__(self, lookup_df: DataFrame, join_keys: Sequence[str]):
        self._table = checkpoint(lookup_df)
        self._on = list(join_keys)
        self.is_small = _estimate_table_bytes(self._table) <= limit(
            lookup_df.sparkSession, "broadcastBytes"
        )

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table; ``how`` is inner, left, semi or anti."""
        if self.is_small:
            return df.join(F.broadcast(self._table), self._on, how)
        return _salted_join(df, self._table, self._on, how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a single-use ``LookupTable``."""
    return LookupTable(lookup_df, join_keys).join(df, how)


def filter_by_ids(df: DataFrame, ids_df: DataFrame, id_col: str) -> DataFrame:
    """Keep the rows whose bigint ``id_col`` appears in ``ids_df``. Nulls never match.

    Up to ``collectRows`` IDs are pushed down as an IN filter, so Parquet can skip row groups with
    no match. Selecting a few recent IDs therefore reads only a small part of a large history.
    """
    distinct_ids = ids_df.select(id_col).dropna().distinct()
    max_ids = limit(df.sparkSession, "collectRows")
    collected_ids = distinct_ids.take(max_ids + 1)
    if len(collected_ids) > max_ids:
        return lookup_join(df, distinct_ids, [id_col], "semi").select(df.columns)
    id_literals = ", ".join(f"{value:d}L" for (value,) in collected_ids)
    return df.filter(f"{id_col} IN ({id_literals})" if collected_ids else "false")


def repartition_by_row_count(
    df: DataFrame, n_rows: int, *keys: Column | str
) -> DataFrame:
    """Repartition by ``keys`` so that ``n_rows`` rows yield about ``sortRows`` rows per task.

    Spark sizes tasks by compressed bytes, but narrow, repetitive rows need far more memory in a
    sort or hash table. Repartitioning is skipped if the default parallelism is sufficient.
    """
    spark = df.sparkSession
    n_partitions = -(-n_rows // limit(spark, "sortRows"))
    if n_partitions <= spark.sparkContext.defaultParallelism:
        return df
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(n_partitions, shuffle_partitions), *keys)


def _estimate_table_bytes(df: DataFrame) -> int:
    row_bytes = sum(
        _estimate_value_bytes(F.col(field.name), field.dataType) for field in df.schema
    )
    return df.agg(F.sum(row_bytes)).first()[0] or 0


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        n_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, StringType):
        n_bytes = F.octet_length(value)
    elif isinstance(data_type, ArrayType):
        n_bytes = (
            F.octet_length(value.cast("string")) + F.size(value) * _BYTES_PER_VALUE
        )
    else:
        return F.lit(_BYTES_PER_VALUE)
    return F.zeroifnull(n_bytes) + _BYTES_PER_VALUE


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: list[str], how: str
) -> DataFrame:
    """Join with salted hot keys, replicating each hot key's lookup row once per salt.

    The salt is a hash of the row's content, so partitioning is deterministic across task retries.
    """
    rows_per_task = limit(df.sparkSession, "taskRows")
    key_hash = F.xxhash64(*join_keys).alias("_key_hash")
    # All non-hot keys are counted in a single null group.
    hot_key_hash = F.when(F.col("count") > rows_per_task, F.col("_key_hash")).alias(
        "_key_hash"
    )
    key_counts = (
        df.groupBy(key_hash)
        .count()
        .groupBy(hot_key_hash)
        .agg(F.sum("count").alias("n_rows"))
    )
    key_counts = checkpoint(key_counts)
    n_rows = (key_counts.agg(F.sum("n_rows")).first()[0] or 0) + lookup_df.count()
    hot_keys = checkpoint(
        key_counts.filter(F.isnotnull("_key_hash"))
        .select("_key_hash", F.ceil(F.col("n_rows") / rows_per_task).alias("_n_salts"))
        .orderBy(F.desc("_n_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))

    def add_salt(join_side: DataFrame, salt: Column) -> DataFrame:
        salted = join_side.select("*", key_hash).join(
            F.broadcast(hot_keys), "_key_hash", "left"
        )
        salted = salted.select(*join_side.columns, salt.alias("_salt"))
        return repartition_by_row_count(salted, n_rows, *join_keys, "_salt")

    # Spark cannot hash map types, so cast them to strings.
    hash_cols = [
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in df.dtypes
    ]
    salted_df = add_salt(df, F.pmod(F.xxhash64(*hash_cols), n_salts))
    replicated_lookup = add_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), n_salts - 1))
    )
    return salted_df.join(
        replicated_lookup.hint("merge"), [*join_keys, "_salt"], how
    ).drop("_salt")

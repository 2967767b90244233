"""Skew-aware left joins between a large log and a lookup table of unknown size."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from sessionlens.operators.hot_keys import get_hot_key_shares
from sessionlens.runtime import create_literal_df, materialize, get_shuffle_partitions

BROADCAST_SETTING = "spark.sessionlens.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Optional lookup table column holding each key's row count in the log the table was fitted on.
KEY_WEIGHT = "_key_weight"

# Salt buckets are this many times smaller than a partition, so several buckets hashing to the
# same partition do not cause skew.
_SPLITS_PER_PARTITION = 16

# Id columns that distinguish rows with the same join key and can be used to derive a salt.
_ROW_IDS = ("session_id", "delivery_id", "line_id")
_WORD_BYTES = 8


@dataclass(frozen=True)
class Lookup:
    """A reusable lookup table with at most one row per join key.

    App, place and file tables all grow with the data, and one key may cover a third of a log.
    The table is therefore materialised once and its size estimated. Up to the ``BROADCAST_SETTING``
    threshold it is broadcast, so the log is not shuffled. Above it, both sides are shuffled and
    each hot key is salted across as many tasks as it needs. If the table has a ``KEY_WEIGHT``
    column, hot keys come from those fit-time weights plus the ``with_hot_keys`` metadata on the
    log, so the log is read only once. Otherwise an extra pass counts the keys in the log first.
    """

    table: DataFrame
    keys: Sequence[str]
    n_bytes: int

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Create a lookup by materialising ``table`` and estimating its size."""
        table = materialize(table)
        ((n_bytes,),) = table.agg(_table_bytes(table)).collect()
        return cls(table, keys, n_bytes or 0)

    @classmethod
    def per_group(
        cls, table: DataFrame, keys: Sequence[str], column: str, groups: Sequence[str]
    ) -> dict[str, "Lookup"]:
        """Create a lookup for each of the ``groups`` in ``column``, sizing them all in one pass.

        Every use of a lookup scans the table it was filtered from. If one group makes up most of
        that table, the remaining groups are materialised separately to avoid scanning it.
        """
        table = materialize(table.filter(F.col(column).isin(*groups)))
        sizes = dict(
            table.groupBy(column).agg(_table_bytes(table.drop(column))).collect()
        )
        dominant_groups = [
            group for group, size in sizes.items() if 2 * size > sum(sizes.values())
        ]
        remaining_df = (
            materialize(table.filter(~F.col(column).isin(dominant_groups)))
            if dominant_groups
            else table
        )

        def build_lookup(group: str) -> "Lookup":
            group_df = (table if group in dominant_groups else remaining_df).filter(
                F.col(column) == group
            )
            return cls(group_df.drop(column), keys, sizes.get(group, 0))

        return {group: build_lookup(group) for group in groups}

    @property
    def is_small(self) -> bool:
        """Whether the table is within the Spark session's broadcast threshold."""
        return self.n_bytes <= broadcast_limit(self.table.sparkSession)

    def renamed(self, column_mapping: Mapping[str, str]) -> "Lookup":
        """Return a copy of this lookup with its columns and join keys renamed."""
        keys = [column_mapping.get(key, key) for key in self.keys]
        return Lookup(self.table.withColumnsRenamed(column_mapping), keys, self.n_bytes)

    def attach(self, df: DataFrame, needs_lookup: Column | None = None) -> DataFrame:
        """Left join the table to ``df``. Rows with a null or unmatched key get nulls.

        Rows where ``needs_lookup`` is false or null may also get nulls, to avoid shuffling them.
        """
        if self.is_small:
            return df.join(
                F.broadcast(self.table.drop(KEY_WEIGHT)), list(self.keys), "left"
            )
        if needs_lookup is None or KEY_WEIGHT in self.table.columns:
            return self._salted_join(df)
        skipped_df = df.filter(~needs_lookup.eqNullSafe(True))
        return self._salted_join(df.filter(needs_lookup)).unionByName(
            skipped_df, allowMissingColumns=True
        )

    def _salted_join(self, df: DataFrame) -> DataFrame:
        # Identify hot keys by hash to bound their size. A hash collision only causes one extra
        # key to be salted.
        key_hash = F.xxhash64(*self.keys).alias("_key_hash")
        if KEY_WEIGHT in self.table.columns:
            counts = self.table.groupBy(key_hash).agg(F.sum(KEY_WEIGHT).alias("count"))
        else:
            counts = materialize(df.groupBy(key_hash).count())
        n_tasks = get_shuffle_partitions(df.sparkSession)
        hot_keys = F.broadcast(hot_key_splits(counts, n_tasks, get_hot_key_shares(df)))
        n_splits = F.coalesce("_n_splits", F.lit(1))

        def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
            joined_df = input_df.select("*", key_hash).join(
                hot_keys, "_key_hash", "left"
            )
            return joined_df.withColumn("_salt", salt).drop(
                "_key_hash", "_n_splits", KEY_WEIGHT
            )

        row_hash = _row_hash(df)
        has_key = reduce(and_, (F.col(key).isNotNull() for key in self.keys))
        salted_df = with_salt(
            df, F.when(has_key, F.pmod(row_hash, n_splits)).otherwise(row_hash)
        )
        replicated_df = with_salt(
            self.table, F.explode(F.sequence(F.lit(0), n_splits - 1))
        )
        return salted_df.join(
            replicated_df.hint("merge"), [*self.keys, "_salt"], "left"
        ).drop("_salt")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the Spark session's broadcast threshold in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def prepare_filter_keys(keys_df: DataFrame) -> DataFrame:
    """Return distinct, join-hinted keys for filtering a unique-keyed table (no salting needed)."""
    lookup = Lookup.of(keys_df.distinct(), keys_df.columns)
    return lookup.table.hint("broadcast" if lookup.is_small else "merge")


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with unique ``keys`` and possible duplicates. Nulls compare equal.

    Only key hashes are counted, so a collision just marks two more rows as possible duplicates.
    Rows are not shuffled if the duplicate hashes can be broadcast, and even otherwise no task sorts
    or buffers them. ``df`` is read three times, so materialise an expensive input first.
    """
    hashed_df = df.withColumn("_hash", F.xxhash64(*keys))
    counts = hashed_df.groupBy("_hash").count()
    lookup = Lookup.of(counts.filter(F.col("count") > 1).select("_hash"), ["_hash"])
    duplicate_hashes = lookup.table.hint(
        "broadcast" if lookup.is_small else "shuffle_hash"
    )
    return tuple(
        hashed_df.join(duplicate_hashes, "_hash", how).drop("_hash")
        for how in ("anti", "semi")
    )


def row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row of ``table`` in bytes."""
    return reduce(
        add, (_value_bytes(F.col(field.name), field.dataType) for field in table.schema)
    )


def hot_key_splits(
    counts: DataFrame, n_tasks: int, sampled_shares: Sequence[tuple[int, float]] = ()
) -> DataFrame:
    """Return each ``_key_hash`` that needs multiple salt buckets, with that count as ``_n_splits``.

    A key's share is the larger of its share of ``count`` and its ``sampled_shares`` entry. The
    result is bounded by the number of buckets plus sampled keys, so it is safe to broadcast.
    """
    counted_df = counts.select(
        "_key_hash", F.col("count") / counts.agg(F.sum("count")).scalar()
    )
    sampled_df = create_literal_df(
        counts.sparkSession, sampled_shares, "_key_hash long, share double"
    )
    n_splits = F.ceil(F.col("share") * _SPLITS_PER_PARTITION * n_tasks)
    hot_key_groups = (
        sampled_df.union(counted_df).filter(n_splits > 1).groupBy("_key_hash")
    )
    return materialize(hot_key_groups.agg(F.max(n_splits).alias("_n_splits")))


def _row_hash(df: DataFrame) -> Column:
    """Hash the id columns, or all columns if none exist. Spark can only hash maps as strings."""
    id_columns = [name for name in _ROW_IDS if name in df.columns]
    all_columns = (
        F.col(name).cast("string") if "map<" in dtype else name
        for name, dtype in df.dtypes
    )
    return F.xxhash64(*(id_columns or all_columns))


def _table_bytes(table: DataFrame) -> Column:
    return F.sum(row_bytes(table))


def _value_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's size in bytes within a broadcast row, including padding."""
    word_size = F.lit(_WORD_BYTES).cast("long")
    if isinstance(kind, (StringType, BinaryType)):
        return 2 * word_size + F.coalesce(F.octet_length(value), F.lit(0))
    if isinstance(kind, ArrayType):
        array_bytes = F.aggregate(
            value, 3 * word_size, lambda acc, x: acc + _value_bytes(x, kind.elementType)
        )
        return F.coalesce(array_bytes, word_size)
    if isinstance(kind, MapType):
        key_bytes = _value_bytes(F.map_keys(value), ArrayType(kind.keyType))
        return key_bytes + _value_bytes(F.map_values(value), ArrayType(kind.valueType))
    if isinstance(kind, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in kind),
            2 * word_size,
        )
    return word_size

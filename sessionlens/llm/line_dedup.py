"""Cross-document line deduplication using only built-in Spark functions.

Only line hashes and positions are shuffled. They are aggregated into one compressed keep bitmap per
document, which can be stored, inspected, or applied to the texts.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.corpus import (
    ASCII_WHITESPACE,
    ascii_lower,
    document_key,
    bind_once,
    text_or_empty,
    with_decision,
)
from sessionlens.runtime import get_shuffle_partitions

_BUCKETS_PER_PARTITION = 2
_HOT_KEY_THRESHOLD = 1000
_KEEP_ALL_MASK = -1


def build_keep_bitmaps(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and a ``keep`` bitmap for each document with dropped lines.

    Texts are split on line feeds. A line's deduplication key is the line with ASCII whitespace
    trimmed and A-Z lowercased. If a key has at least ``min_length`` code points and appears under
    at least ``min_documents`` ids, its lines are dropped from all but the document with the largest
    id. Rows that share an id count as one document. Rows with a null id are ignored.

    ``keep`` maps ``i // 64`` to a word whose bit ``i % 64`` is set if line ``i`` is kept. Words
    with all bits set are omitted.
    """
    lines = _hash_lines(documents, min_length)
    duplicates = _find_duplicate_lines(
        lines.distinct() if _has_hot_key(documents) else lines, min_documents
    )
    line_bit = F.expr("shiftleft(1L, position % 64)")
    return (
        duplicates.repartition("doc_id", "text_hash")
        .groupBy("doc_id", "text_hash", F.shiftright("position", 6).alias("index"))
        .agg(F.bitwise_not(F.bit_or(line_bit)).alias("word"))
        .groupBy("doc_id", "text_hash")
        .agg(F.sort_array(F.collect_list(F.struct("index", "word"))).alias("keep"))
        .withColumn("keep", F.map_from_entries("keep"))
    )


def apply_bitmaps(documents: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``. Null or empty text is one empty line."""
    lines = _split_lines()
    keep_map = F.col("kept_text")
    words = F.transform(
        F.sequence(F.lit(0), F.array_max(F.map_keys(keep_map))),
        lambda i: F.try_element_at(keep_map, i),
    )

    def filter_lines(bitmap: Column) -> Column:
        def is_kept(_line: Column, position: Column) -> Column:
            word = F.coalesce(
                F.get(bitmap, F.shiftright(position, 6)), F.lit(_KEEP_ALL_MASK)
            )
            return F.bit_get(word, position % 64) == 1

        return F.array_join(F.filter(lines, is_kept), "\n")

    n_dropped = F.aggregate(
        F.map_values(keep_map),
        F.lit(0),
        lambda acc, word: acc + F.bit_count(F.bitwise_not(word)),
    )
    joined_df = with_decision(
        documents, bitmaps.withColumnRenamed("keep", "kept_text"), "kept_text"
    )
    return joined_df.withColumns(
        {
            "kept_text": F.when(keep_map.isNull(), text_or_empty()).otherwise(
                bind_once(words, filter_lines)
            ),
            "n_lines": F.size(lines).cast("long"),
            "n_dropped": F.coalesce(n_dropped, F.lit(0)).cast("long"),
        }
    )


def dedup_lines(
    documents: DataFrame, min_length: int = 20, min_documents: int = 3
) -> DataFrame:
    """Apply the bitmaps from ``build_keep_bitmaps``, returning one output row per input row."""
    return apply_bitmaps(
        documents, build_keep_bitmaps(documents, min_length, min_documents)
    )


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _hash_lines(documents: DataFrame, min_length: int) -> DataFrame:
    """Hash line keys to 128 bits of SHA-256, enough to avoid collisions in trillions of lines."""
    stripped = F.btrim("line", F.lit(ASCII_WHITESPACE))
    line_hash = F.unhex(F.left(F.sha2(ascii_lower(stripped), 256), F.lit(32)))
    return (
        documents.filter(F.col("doc_id").isNotNull())
        .select(*document_key(), _split_lines().alias("lines"))
        .select(
            "doc_id", "text_hash", F.posexplode_outer("lines").alias("position", "line")
        )
        .filter(F.length(stripped) >= min_length)
        .select(line_hash.alias("line_hash"), "doc_id", "text_hash", "position")
    )


def _has_hot_key(documents: DataFrame) -> bool:
    """Check whether any id has so many rows that its lines need deduplicating before salting."""
    id_counts = documents.select("doc_id").dropna().groupBy("doc_id").count()
    return not id_counts.filter(F.col("count") > _HOT_KEY_THRESHOLD).isEmpty()


def _find_duplicate_lines(lines: DataFrame, min_documents: int) -> DataFrame:
    """Return the lines to drop: those outside the document with the largest id for a shared hash.

    A single line may appear in a third of all documents, so rows are first salted into buckets
    (``lane``) by document id to avoid skew. A line ranked below the top ``min_documents`` documents
    of its bucket is a duplicate regardless of the other buckets, and keeps its salt. Only the top
    documents of each bucket move to bucket 0, where the document to keep is chosen.
    """
    n_buckets = _BUCKETS_PER_PARTITION * get_shuffle_partitions(lines.sparkSession)
    sort_keys = [F.desc("doc_id"), "position"]
    bucket_window = Window.partitionBy("line_hash", "lane").orderBy(sort_keys[0])
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    doc_rank = F.dense_rank().over(bucket_window)
    return (
        lines.withColumn("lane", F.pmod(F.xxhash64("doc_id"), F.lit(n_buckets)) + 1)
        .withColumn(
            "lane", F.when(doc_rank > max(min_documents, 1), F.col("lane")).otherwise(0)
        )
        .repartitionByRange("line_hash", "lane")
        .sortWithinPartitions("line_hash", "lane", *sort_keys)
        .withColumn("place", doc_rank)
        .withColumn("is_shared", F.max("place").over(unbounded_window) >= min_documents)
        .filter((F.col("lane") > 0) | (F.col("is_shared") & (F.col("place") > 1)))
        .select("doc_id", "text_hash", "position")
    )

"""URL allowlist and blocklist filtering, backed by memory-mapped sorted arrays of digests.

A rule is a host and a path, such as ``example.org/es/``. It matches URLs on that host or any of its
subdomains whose path starts with the rule's path. The candidate keys for a URL are therefore its
host suffixes combined with its path prefixes. Candidates are hashed and looked up by binary search,
and each hit is compared with the stored rule, so hash collisions do not affect the result.

The lookup strategy depends on the index size. An index within the size limit is distributed to
every node, where workers share one memory-mapped copy, and the pages are never shuffled. A larger
index stays in a DataFrame, and the candidate keys are shuffled to the corresponding index files.
"""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.blocks import count_blocks
from sessionlens.llm.corpus import (
    ascii_lower,
    bind_once,
    limit_arrow_batches,
    text_or_empty,
)
from sessionlens.llm.ragged import concat_ranges, find_run_bounds
from sessionlens.operators.lookup import Lookup
from sessionlens.runtime import materialize, new_work_dir
from sessionlens.sources.files import write_bytes

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_RULES_SCHEMA = pa.schema(
    {"digest": pa.int64(), "rule": pa.string(), "blocks": pa.bool_()}
)
_PRECEDENCE_SORT_KEYS = (
    ("length", "descending"),
    ("blocks", "descending"),
    ("rule", "ascending"),
)
_URL_KEY_COLUMNS = ["host", "path"]


def extract_url_host(url: Column) -> Column:
    """Extract the text after the first ``://`` up to ``/``, ``?`` or ``#``, lowercasing A-Z."""
    return ascii_lower(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_url_path(url: Column) -> Column:
    """Extract the text after the host up to ``?`` or ``#``."""
    return F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


@dataclass(frozen=True)
class RuleIndex:
    """Hash-partitioned index of URL rules, stored in sorted ``files`` (file, content).

    A rule's file number is its digest modulo ``n_files``. Executors memory-map the files listed in
    ``file_names``, which is empty if the index is too large to distribute. ``most_labels`` and
    ``path_lengths`` record the rules' maximum host depth and distinct path lengths.
    """

    files: DataFrame
    n_files: int
    file_bytes: int
    file_names: tuple[str | None, ...]
    most_labels: int
    path_lengths: tuple[int, ...]

    @classmethod
    def build(
        cls, rules: DataFrame, file_bytes: int = 32 * 2**20, shipped_bytes: int = 2**30
    ) -> "RuleIndex":
        """Index ``rules`` (host, path, verdict) for the lifetime of the Spark application.

        A null path is treated as empty and matches every path. Rules with no host, or with a
        verdict other than allow or block, are ignored. If a rule has both verdicts, block takes
        precedence. Files are sorted in separate tasks, so the number of rules is not limited by
        memory. The index is distributed to executors only if all files fit in ``shipped_bytes``;
        the verdicts are the same either way.
        """
        host = ascii_lower(F.col("host")).alias("host")
        path = text_or_empty("path").alias("path")
        distinct_rules = materialize(
            rules.filter((F.col("host") != "") & F.col("verdict").isin(ALLOW, BLOCK))
            .groupBy(host, path)
            .agg(F.bool_or(F.col("verdict") == BLOCK).alias("blocks"))
        )
        ((max_labels, path_lengths),) = distinct_rules.agg(
            F.max(_count_host_labels(F.col("host"))), F.collect_set(F.length("path"))
        ).collect()

        rule = F.concat("host", "path")
        n_files = count_blocks(distinct_rules, _entry_bytes(rule), file_bytes)
        files = materialize(
            distinct_rules.select(
                F.xxhash64(rule).alias("digest"), rule.alias("rule"), "blocks"
            )
            .groupBy(F.pmod("digest", F.lit(n_files)))
            .applyInArrow(_serialize_sorted_rules, "first_digest long, content binary")
            .select(F.pmod("first_digest", F.lit(n_files)).alias("file"), "content")
        )
        file_names = (
            _distribute_files(files, n_files)
            if n_files * file_bytes <= shipped_bytes
            else ()
        )
        return cls(
            files,
            n_files,
            file_bytes,
            file_names,
            max_labels or 1,
            tuple(sorted(path_lengths)),
        )

    def judge(self, pages: DataFrame, default: str = ALLOW) -> DataFrame:
        """Add the ``host``, ``path``, matching ``rule`` and ``verdict`` for each ``url``.

        The longest matching rule applies. Ties are broken in favour of block rules, then by
        code-point order. If no rule matches, ``rule`` is null and the verdict is ``default``. A URL
        that is null or lacks ``://`` has an empty host and path. Duplicate rows are preserved.
        """
        if default not in (ALLOW, BLOCK):
            raise ValueError(f"default must be {ALLOW!r} or {BLOCK!r}, not {default!r}")
        limit_arrow_batches(pages.sparkSession)
        url = text_or_empty("url")
        matched_rule = F.col("rule")
        verdict = (
            F.when(matched_rule["blocks"], BLOCK)
            .when(~matched_rule["blocks"], ALLOW)
            .otherwise(default)
        )
        match_rules = (
            self._match_in_place if self.file_names else self._match_by_shuffle
        )
        matched_df = match_rules(
            pages.withColumns(
                {"host": extract_url_host(url), "path": extract_url_path(url)}
            )
        )
        return matched_df.withColumns(
            {"rule": matched_rule["rule"], "verdict": verdict}
        )

    def _match_in_place(self, pages: DataFrame) -> DataFrame:
        # Spark cannot plan lambdas in a Python UDF's argument, so separate the two with explode.
        candidates = F.explode(F.array(self._candidates(F.col("host"), F.col("path"))))
        candidates_df = pages.withColumn("rule", candidates)
        return candidates_df.withColumn("rule", self._best_rule(F.col("rule")))

    def _match_by_shuffle(self, pages: DataFrame) -> DataFrame:
        """Match rules with a shuffle, deduplicating (host, path) pairs and candidate keys first."""
        distinct_urls = materialize(pages.select(_URL_KEY_COLUMNS).distinct())
        candidates_df = distinct_urls.select(
            "*", F.inline(self._candidates(F.col("host"), F.col("path")))
        )
        matched_keys = self._rules_among(
            materialize(candidates_df.select("digest", "key").distinct())
        )
        matches_df = (
            Lookup.of(matched_keys, ["key"])
            .attach(candidates_df)
            .dropna(subset="blocks")
        )
        rule = F.struct(F.col("key").alias("rule"), "blocks")
        precedence = F.struct(-F.length("key"), ~F.col("blocks"), "key")
        best_rules = matches_df.groupBy(_URL_KEY_COLUMNS).agg(
            F.min_by(rule, precedence).alias("rule")
        )
        nested_df = pages.select(*_URL_KEY_COLUMNS, F.struct("*").alias("page"))
        page = F.col("page").withField("rule", F.col("rule"))
        return (
            Lookup.of(best_rules, _URL_KEY_COLUMNS)
            .attach(nested_df)
            .select(F.inline(F.array(page)))
        )

    def _rules_among(self, keys: DataFrame) -> DataFrame:
        """Return (key, blocks) for the ``keys`` found in the index.

        Keys are salted into groups about the size of one file, and each file is replicated per salt.
        """
        n_salts = count_blocks(
            keys, _entry_bytes(F.col("key")), self.n_files * self.file_bytes
        )
        file_id = F.pmod("digest", F.lit(self.n_files))
        salt = F.pmod(F.hash("digest"), F.lit(n_salts))
        replicated_files = self.files.withColumn(
            "lane", F.explode(F.sequence(F.lit(0), F.lit(n_salts - 1)))
        )
        return (
            keys.withColumns({"file": file_id, "lane": salt})
            .groupBy("file", "lane")
            .cogroup(replicated_files.groupBy("file", "lane"))
            .applyInArrow(_lookup_keys, "key string, blocks boolean")
        )

    def _candidates(self, host: Column, path: Column) -> Column:
        """Build a URL's candidate keys, limited to the indexed host depth and path lengths."""
        depths = F.sequence(
            F.lit(1), F.least(_count_host_labels(host), F.lit(self.most_labels))
        )
        path_lengths = F.lit(list(self.path_lengths)).cast("array<int>")
        prefix_lengths = F.filter(path_lengths, lambda n: n <= F.length(path))

        def prepend_host_suffixes(prefixes: Column) -> Column:
            def build_keys_at_depth(depth: Column) -> Column:
                suffix = F.call_function("substring_index", host, F.lit("."), -depth)
                return F.transform(prefixes, lambda prefix: F.concat(suffix, prefix))

            return F.flatten(F.transform(depths, build_keys_at_depth))

        keys = bind_once(
            F.transform(prefix_lengths, lambda n: F.left(path, n)),
            prepend_host_suffixes,
        )
        return F.transform(
            keys, lambda k: F.struct(F.xxhash64(k).alias("digest"), k.alias("key"))
        )

    def _best_rule(self, candidates: Column) -> Column:
        return_type = "struct<rule: string, blocks: boolean>"
        file_names = self.file_names
        if not any(file_names):
            return F.lit(None).cast(return_type)

        @F.arrow_udf(return_type)
        def best_rule_udf(batch: pa.Array) -> pa.Array:
            return lookup_best_rules(
                batch,
                lambda file_id: _memory_map_file(file_names[file_id]),
                len(file_names),
            )

        return best_rule_udf(candidates)


def lookup_best_rules(
    candidates: pa.ListArray, open_file: Callable[[int], pa.RecordBatch], n_files: int
) -> pa.StructArray:
    """Return the highest-precedence (rule, blocks) for each list of (digest, key) candidates.

    Files must be sorted by digest. Each digest is looked up only in the file it is partitioned to.
    """
    digests, keys = candidates.flatten().flatten()
    digests = digests.to_numpy()
    row_ids = np.repeat(np.arange(len(candidates)), candidates.value_lengths())
    file_order = np.argsort(digests % n_files)
    hits = []
    for positions in np.split(
        file_order, find_run_bounds(digests[file_order] % n_files)[1:-1]
    ):
        index = open_file(digests[positions[0]] % n_files if len(positions) else 0)
        index_digests = index["digest"].to_numpy()
        starts = np.searchsorted(index_digests, digests[positions], "left")
        n_matches = np.searchsorted(index_digests, digests[positions], "right") - starts
        hit_positions = np.repeat(positions, n_matches)
        digest_hits = index.take(concat_ranges(starts, n_matches)).append_column(
            "row", pa.array(row_ids[hit_positions])
        )
        hits.append(
            digest_hits.filter(pc.equal(digest_hits["rule"], keys.take(hit_positions)))
        )

    matches = pa.Table.from_batches(hits)
    matches = matches.append_column("length", pc.utf8_length(matches["rule"]))
    matches = matches.sort_by([("row", "ascending"), *_PRECEDENCE_SORT_KEYS])
    matched_rows = matches["row"].to_numpy()
    group_starts = find_run_bounds(matched_rows)[:-1]
    best_indices = np.full(len(candidates), -1)
    best_indices[matched_rows[group_starts]] = group_starts
    best_rules = matches.take(pa.array(best_indices, mask=best_indices < 0))
    field_names = ["rule", "blocks"]
    return pa.StructArray.from_arrays(
        [best_rules[name].combine_chunks() for name in field_names], field_names
    )


def _count_host_labels(host: Column) -> Column:
    return F.regexp_count(host, F.lit(r"\.")) + 1


def _entry_bytes(rule: Column) -> Column:
    return F.octet_length(rule) + 16


def _serialize_sorted_rules(rules: pa.Table) -> pa.Table:
    rules = rules.cast(_RULES_SCHEMA).sort_by("digest")
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, _RULES_SCHEMA) as writer:
        writer.write_table(rules.combine_chunks())
    content = sink.getvalue().to_pybytes()
    return pa.table({"first_digest": rules["digest"][:1], "content": [content]})


def _distribute_files(files: DataFrame, n_files: int) -> tuple[str | None, ...]:
    """Distribute the files to all executors, one at a time, and return their SparkFiles names."""
    spark = files.sparkSession
    work_dir = new_work_dir(spark, "url-rules")
    file_names = [None] * n_files
    for file_id, content in files.toLocalIterator():
        name = file_names[file_id] = f"url-rules-{uuid.uuid4().hex}.arrow"
        spark.sparkContext.addFile(write_bytes(spark, f"{work_dir}/{name}", content))
    return tuple(file_names)


def _lookup_keys(keys: pa.Table, files: pa.Table) -> pa.Table:
    """Return (key, blocks) for the ``keys`` found in the cogrouped index file, if there is one."""
    matches = _RULES_SCHEMA.empty_table().select(["rule", "blocks"])
    if len(keys) and len(files):
        index = pa.ipc.open_file(files["content"][0].as_py()).get_batch(0)
        candidates = keys.select(["digest", "key"]).to_struct_array().combine_chunks()
        singleton_lists = pa.ListArray.from_arrays(np.arange(len(keys) + 1), candidates)
        matches = pa.Table.from_struct_array(
            lookup_best_rules(singleton_lists, lambda _: index, 1)
        ).drop_null()
    return matches.rename_columns(["key", "blocks"])


def _memory_map_file(file_name: str | None) -> pa.RecordBatch:
    if file_name is None:
        return pa.RecordBatch.from_pylist([], _RULES_SCHEMA)
    return pa.ipc.open_file(pa.memory_map(SparkFiles.get(file_name))).get_batch(0)

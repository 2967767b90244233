"""Predefined ``(spark, data_dir)`` queries that each apply one operator to a full table.

Texts and token ids are reported as digests to keep the results small enough to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.llm import (
    bpe,
    line_dedup,
    packing,
    passage_dedup,
    simhash,
    token_store,
    toxicity,
)
from sessionlens.llm.compression_model import CompressionModel
from sessionlens.llm.corpus import to_hex64, read_table, text_or_empty
from sessionlens.llm.hard_negatives import SegmentIndex
from sessionlens.llm.merkle import MerkleManifest, concat_sibling_digests
from sessionlens.llm.minhash import MinHash, fingerprint_to_hex
from sessionlens.llm.neighbours import NeighbourIndex
from sessionlens.llm.successors import with_next_document
from sessionlens.llm.token_counts import count_tokens
from sessionlens.llm.tokenizing import resolve_tokenizer_path
from sessionlens.llm.url_filter import ALLOW, BLOCK, RuleIndex
from sessionlens.runtime import (
    with_codegen_barrier,
    create_literal_df,
    new_work_dir,
    ensure_parallelism,
)

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

CONTEXT_TOKENS = 4096

# Plain text computes loss on every token and needs no segment cap, so only the token limit applies.
DOCUMENT_LIMITS = packing.SequenceLimits(tokens=2048, segments=2048, loss_tokens=2048)
CONVERSATION_LIMITS = packing.SequenceLimits(tokens=2048, segments=12, loss_tokens=1792)

URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read document ids and texts, partitioned to use all cores."""
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def classify_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page URL using ``URL_RULES``. Pages that match no rule are allowed."""
    rules_df = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    classified_df = RuleIndex.build(rules_df).judge(
        read_table(spark, data_dir, "pages")
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


CLASSIFY_URLS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(str, URL_RULES))}),
parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping those with the highest doc id."""
    deduped_df = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_lines", "n_dropped", digest)


DEDUPLICATE_LINES_SQL = r"""
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
shared AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3),
judged AS (
    SELECT *, coalesce(doc_id = keeper, true) AS stays FROM keyed LEFT JOIN shared USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (NOT stays) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (stays), '')) AS kept_sha256
FROM judged GROUP BY doc_id
"""


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of at least 50 bytes that also appear in an earlier document."""
    deduped_df = passage_dedup.dedup_passages(
        read_table(spark, data_dir, "documents")["doc_id", "text"]
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["stop"] - span["start"],
    )
    return deduped_df.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each text with the word vocabulary, then decode the token ids back to text."""
    tokenizer_path = resolve_tokenizer_path(WORD_VOCABULARY)
    return bpe.decode(
        bpe.encode(read_documents(spark, data_dir), tokenizer_path), tokenizer_path
    ).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return NeighbourIndex.build(embeddings_df).search(
        embeddings_df.filter(F.col("vec_id") % 20 == 0), k=20
    )


def fit_toxicity(
    spark: SparkSession, documents_df: DataFrame, data_dir: str
) -> CompressionModel:
    """Fit the toxicity model on the ``labels`` table, excluding the 20% holdout set."""
    return toxicity.fit(
        documents_df, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag those held out from training."""
    model = fit_toxicity(spark, read_table(spark, data_dir, "documents"), data_dir)
    scored_df = toxicity.score(read_documents(spark, data_dir), model)
    return scored_df.select(
        "doc_id", _is_held_out().alias("held_out"), "score", "predicted"
    )


def build_fingerprint_pairs(documents_df: DataFrame) -> DataFrame:
    """Pair each document's ``text`` and ``fingerprint`` with those of the next document by id."""
    return with_next_document(
        documents_df, MinHash().add_fingerprints, ["text", "fingerprint"]
    )


def compute_fingerprint_similarity(pairs_df: DataFrame) -> DataFrame:
    """Compute each document's MinHash similarity to its edited text and to the next document.

    Expects the output of ``build_fingerprint_pairs`` with an added ``edited`` text column.
    """
    minhash = MinHash()
    fingerprint = F.col("fingerprint")
    n_chars = F.length("text").cast("long").alias("n_chars")
    projected_df = pairs_df.select(
        "doc_id", n_chars, "fingerprint", "next_fingerprint", "edited"
    )
    fingerprints_df = with_codegen_barrier(
        projected_df.withColumn(
            "edited_fingerprint", minhash.fingerprint(F.col("edited"))
        )
    )
    return fingerprints_df.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint_to_hex(fingerprint).alias("fingerprint"),
        fingerprint_to_hex(F.col("edited_fingerprint")).alias("edited_fingerprint"),
        minhash.similarity(fingerprint, F.col("edited_fingerprint")).alias(
            "near_edited"
        ),
        minhash.similarity(fingerprint, F.col("next_fingerprint")).alias("near_next"),
    )


def build_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tokenized corpus to the shared work directory and summarise the stored tokens."""
    store_dir = new_work_dir(spark, "tokens")
    documents_df = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        documents_df, store_dir, resolve_tokenizer_path(BYTE_VOCABULARY), end_id=2
    )
    stored_df = token_store.read_tokens(spark, store_dir)
    return stored_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def pack_documents(documents_df: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences, splitting them if padding would exceed 4 tokens."""
    tokenizer_path = resolve_tokenizer_path(BYTE_VOCABULARY)
    packed_df = packing.pack_examples(
        documents_df, tokenizer_path, end_id=1, limits=DOCUMENT_LIMITS, max_padding=4
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    layout_cols = ("doc_tokens", "sequence_id", "offset")
    return packed_df.select(
        "doc_id", "start", "length", checksum, *layout_cols, "loss_tokens", "token_ids"
    )


def get_document_packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document segment in the packed training sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("token_ids")


def get_conversation_packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each exchange's position in instruction-tuning sequences, with loss on responses."""
    packed_df = packing.pack_examples(
        packing.conversations_to_examples(read_table(spark, data_dir, "conversations")),
        resolve_tokenizer_path(BYTE_VOCABULARY),
        end_id=1,
        limits=CONVERSATION_LIMITS,
        prompt="prompt",
        ids=("conv_id", "exchange"),
    )
    return packed_df.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups_df = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    fingerprint = to_hex64(F.col("fingerprint")).alias("fingerprint")
    return groups_df.select("doc_id", fingerprint, "component_id")


def mine_hard_negative_triples(embeddings_df: DataFrame) -> DataFrame:
    """Mine five positives, each with five hard negatives, for every 100th labelled embedding."""
    return SegmentIndex.build(embeddings_df).mine(
        embeddings_df.filter(F.col("vec_id") % 100 == 0)
    )


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts_df = count_tokens(
        read_documents(spark, data_dir), resolve_tokenizer_path(PIECE_VOCABULARY)
    )
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def audit_manifest(documents_df: DataFrame) -> DataFrame:
    """Compute each document's Merkle inclusion proof and verify ``received_text`` against it."""
    audited_df = MerkleManifest().audit(
        documents_df, received={"text": "received_text"}
    )
    proof_digest = F.sha2(concat_sibling_digests(F.col("proof")), 256).alias(
        "proof_sha256"
    )
    return audited_df.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )

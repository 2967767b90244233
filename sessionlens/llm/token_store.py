"""Store a tokenized corpus as a folder of directly addressable token files plus a manifest.

Tasks write the files directly, using names unique to each task attempt. A file is part of the
corpus only if the manifest lists it, and Spark commits the manifest last. A lost executor or an
aborted job can therefore leave orphaned files, but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlens.llm.blocks import assign_blocks
from sessionlens.llm.corpus import document_key, limit_arrow_batches, text_or_empty
from sessionlens.llm.ragged import Ragged, slice_by_budget
from sessionlens.llm.token_file import (
    CHUNK_BITS,
    TokenFile,
    validate_chunk_bits,
    encode_file,
)
from sessionlens.llm.tokenizing import TOKEN_ID_DTYPE, make_encoder_factory
from sessionlens.runtime import materialize, get_shuffle_partitions
from sessionlens.sources.files import to_full_uri
from sessionlens.sources.tables import read_output, write_output

_TOKENS_PER_BATCH = 2**20
_POSITION_BUCKET_BITS = 22


def write_tokens(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_tokens: int = 2**22,
    chunk_bits: Sequence[int] = CHUNK_BITS,
) -> None:
    """Tokenize each text in full, append ``end_id`` and write the token ids in ``doc_id`` order.

    Null text is treated as empty. Null ids sort first, and rows with the same id are all stored,
    ordered by text hash. Documents never span files, and a file is closed once it holds at least
    ``file_tokens`` tokens. ``folder`` must be on a file system that PyArrow can access from the
    executors. Writing to the same folder again replaces the corpus atomically.
    """
    validate_chunk_bits(chunk_bits)
    spark = documents.sparkSession
    limit_arrow_batches(spark)
    get_encoder = make_encoder_factory(spark, tokenizer_path)
    files_uri = _files_uri(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        start = 0
        encoded = (
            (b["doc_id"], get_encoder()(b["text"]).ended_with(end_id)) for b in batches
        )
        for file_index, (doc_ids, tokens) in enumerate(
            _group_by_file(encoded, file_tokens)
        ):
            name = f"tokens-{partition_id:06d}-{file_index:04d}-{uuid.uuid4().hex}.dac"
            _write_file(files_uri, name, encode_file(doc_ids, tokens, chunk_bits))
            n_tokens = len(tokens.values)
            entry = {
                "part": partition_id,
                "file": name,
                "start": start,
                "n_tokens": n_tokens,
            }
            yield pa.RecordBatch.from_pylist([entry])
            start += n_tokens

    # The block id salts heavily duplicated rows so that they can be split across range partitions.
    key = ["doc_id", "text_hash"]
    texts_df = documents.select(*document_key(), text_or_empty().alias("text"))
    texts_df, _ = assign_blocks(texts_df, key, F.octet_length("text") + 1, file_tokens)
    files_df = materialize(
        texts_df.repartitionByRange(*key, "block")
        .sortWithinPartitions(*key)
        .mapInArrow(
            write_partition, "part long, file string, start long, n_tokens long"
        )
    )
    # This unpartitioned window is cheap: it processes one row per task, not one per file.
    running_total = F.sum("n_tokens").over(Window.orderBy("part"))
    partitions_df = files_df.groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    partitions_df = partitions_df.select(
        "part", (running_total - F.col("n_tokens")).alias("before")
    )
    start = (F.col("before") + F.col("start")).alias("start")
    write_output(
        files_df.join(partitions_df, "part").select("file", start, "n_tokens"),
        folder,
        "manifest",
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``file`` with its ``start`` offset in the corpus and its ``n_tokens``."""
    return read_output(
        spark, folder, "manifest", "file string, start long, n_tokens long"
    )


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``token_ids``."""
    files_uri = _files_uri(spark, folder)

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with _open_file(files_uri, entry["file"]) as file:
                yield from _iter_document_batches(file, entry["start"])

    return (
        read_manifest(spark, folder)
        .repartition(get_shuffle_partitions(spark))
        .mapInArrow(
            read_files, "doc_id long, start long, n_tokens long, token_ids binary"
        )
    )


def lookup_tokens(positions: DataFrame, folder: str) -> DataFrame:
    """Return the ``token_id`` at each distinct ``position``, dropping out-of-range positions."""
    spark = positions.sparkSession
    files_uri = _files_uri(spark, folder)

    def lookup_in_file(requests: pa.Table) -> pa.Table:
        offsets = requests["position"].to_numpy() - requests["start"].to_numpy()
        with _open_file(files_uri, requests["file"][0].as_py()) as file:
            token_ids = list(map(file.token, offsets.tolist()))
        return pa.table({"position": requests["position"], "token_id": token_ids})

    position = F.col("position").cast("long")
    first = F.col("start")
    last = first + F.col("n_tokens") - 1
    buckets = F.sequence(
        *(F.shiftright(bound, _POSITION_BUCKET_BITS) for bound in (first, last))
    )
    return (
        positions.select(position.alias("position"))
        .distinct()
        .withColumn("bucket", F.shiftright(position, _POSITION_BUCKET_BITS))
        .join(
            read_manifest(spark, folder).withColumn("bucket", F.explode(buckets)),
            "bucket",
        )
        .filter(position.between(first, last))
        .groupBy("file")
        .applyInArrow(lookup_in_file, "position long, token_id long")
    )


def _group_by_file(
    encoded: Iterator[tuple[pa.Array, Ragged]], file_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    while True:
        doc_ids, token_arrays, n_tokens = [], [], 0
        while n_tokens < file_tokens and (batch := next(encoded, None)):
            doc_ids.append(batch[0])
            token_arrays.append(batch[1].to_binary())
            n_tokens += len(batch[1].values)
        if not token_arrays:
            return
        yield pa.concat_arrays(doc_ids), Ragged.from_binary(
            pa.chunked_array(token_arrays), TOKEN_ID_DTYPE
        )


def _iter_document_batches(
    file: TokenFile, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, offsets = file.documents()
    lengths = np.diff(offsets)
    for doc_slice in slice_by_budget(lengths, _TOKENS_PER_BATCH):
        token_ids = file.tokens(
            int(offsets[doc_slice.start]), int(offsets[doc_slice.stop])
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[doc_slice],
                "start": file_start + offsets[doc_slice],
                "n_tokens": lengths[doc_slice],
                "token_ids": Ragged.of_lengths(
                    token_ids, lengths[doc_slice]
                ).to_binary(),
            }
        )


def _files_uri(spark: SparkSession, folder: str) -> str:
    return to_full_uri(spark, f"{folder}/files")


def _write_file(files_uri: str, name: str, content: bytes) -> None:
    file_system, path = FileSystem.from_uri(files_uri)
    file_system.create_dir(path)
    with file_system.open_output_stream(f"{path}/{name}") as sink:
        sink.write(content)


@contextmanager
def _open_file(files_uri: str, name: str) -> Iterator[TokenFile]:
    file_system, path = FileSystem.from_uri(files_uri)
    with file_system.open_input_file(f"{path}/{name}") as source:
        yield TokenFile(source)

"""Pack examples into training sequences subject to three simultaneous limits.

Each sequence has a limit on tokens, segments and loss tokens (those that contribute to the loss),
which makes this a vector bin packing problem. Sequences are filled one at a time using the
dot-product heuristic (Panigrahy, Talwar, Uyeda and Wieder, 2011): among the examples that fit, pick
the one whose demand has the largest dot product with the remaining capacity. A sequence with few
loss tokens therefore favours long responses, and one near that limit favours long prompts.
"""

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlens.llm.blocks import assign_blocks
from sessionlens.llm.corpus import limit_arrow_batches, text_or_empty
from sessionlens.llm.ragged import Ragged, concat_ranges
from sessionlens.llm.tokenizing import TOKEN_ID_DTYPE, EncodeFn, make_encoder_factory

_PIECE_SCHEMA = (
    "start long, length long, loss_tokens long, doc_tokens long, sequence_id long, offset long, "
    "token_ids binary"
)
_SEQUENCES_PER_POOL = 2**32

# Per-example overhead in a task, so that empty examples also count towards the pool size.
_BYTES_PER_EXAMPLE = 256


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(astuple(self)) < 1:
            raise ValueError(f"limits must be positive, not {self}")


def pack_examples(
    examples: DataFrame,
    tokenizer_path: str,
    end_id: int,
    limits: SequenceLimits = SequenceLimits(),
    prompt: str | None = None,
    max_padding: int | None = None,
    pool_bytes: int = 3 * 2**20,
    ids: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize and pack examples, returning one row per segment of an example in a sequence.

    An example consists of the tokens of the optional ``prompt`` column, which are masked from the
    loss, followed by the tokens of ``text`` and ``end_id``, which are not. Nulls are treated as
    empty strings. Every row is a separate example, even if its id is null or duplicated. An example
    is split only if it exceeds a limit on its own, or to fill a sequence that would otherwise have
    more than ``max_padding`` unused tokens.

    Each segment holds ``length`` ``token_ids``, beginning at ``start`` in an example of
    ``doc_tokens`` tokens, and its last ``loss_tokens`` tokens contribute to the loss. It is placed
    at ``offset`` in ``sequence_id``, and the integer columns ``ids`` identify its example.

    Examples are hash-partitioned into pools of about ``pool_bytes``, which mixes the sources and
    avoids skew even when one row is heavily duplicated. The result does not depend on the input
    partitioning or the cluster layout; ties go to the smaller id.
    """
    spark = examples.sparkSession
    limit_arrow_batches(spark)
    get_encoder = make_encoder_factory(spark, tokenizer_path)
    rows = examples.select(
        *(F.col(name).cast("long").alias(name) for name in ids),
        (text_or_empty(prompt) if prompt else F.lit("")).alias("prompt"),
        text_or_empty().alias("text"),
    )
    row_size = F.octet_length("prompt") + F.octet_length("text") + _BYTES_PER_EXAMPLE
    pools, _ = assign_blocks(rows, rows.columns, row_size, pool_bytes)

    def pack_pool(pool: pa.Table) -> pa.Table:
        return _pack_pool(pool, get_encoder(), end_id, limits, max_padding)

    schema = ", ".join([*(f"{name} long" for name in ids), _PIECE_SCHEMA])
    return pools.groupBy("block").applyInArrow(pack_pool, schema)


def conversations_to_examples(
    turns: DataFrame, response_role: str = "assistant"
) -> DataFrame:
    """Convert turns (conv_id, turn, role, text) to examples with a zero-based ``exchange`` index.

    An example's ``text`` is one ``response_role`` turn. Its ``prompt`` concatenates all turns since
    the previous response, each followed by a newline; trailing turns with no response get an empty
    ``text``. Null text is treated as empty, a null role is never a response, null turn numbers sort
    first, and duplicate rows are kept. As with documents, each conversation must fit in one task.
    """
    is_response = F.col("role").eqNullSafe(response_role).alias("answers")
    turn = F.struct("turn", is_response, text_or_empty().alias("text"))
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("t")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prompt_turns = F.sort_array(F.collect_list(F.when(~F.col("t.answers"), F.col("t"))))
    lines = F.transform(prompt_turns, lambda t: F.concat(t["text"], F.lit("\n")))
    return (
        turns.select("conv_id", turn.alias("t"))
        .withColumn("exchange", F.count_if("t.answers").over(preceding))
        .groupBy("conv_id", "exchange")
        .agg(
            F.array_join(lines, "").alias("prompt"),
            F.max(F.when(F.col("t.answers"), F.col("t.text")).otherwise("")).alias(
                "text"
            ),
        )
    )


def assign_to_sequences(
    lengths: np.ndarray,
    prompt_lengths: np.ndarray,
    limits: SequenceLimits,
    max_padding: int | None = None,
) -> Iterator[tuple[int, int, int, int, int, int]]:
    """Yield (example, start, length, loss tokens, sequence, offset) for every segment."""
    capacity = np.array(astuple(limits))
    weights = 1.0 / capacity**2
    n_packed = np.zeros(len(lengths), np.int64)

    def compute_demand(example, available: np.ndarray) -> np.ndarray:
        """Return the demand vector of the example's longest next segment that fits ``available``."""
        n_masked = np.maximum(prompt_lengths[example] - n_packed[example], 0)
        max_length = np.minimum(available[0], n_masked + available[2])
        length = np.minimum(lengths[example] - n_packed[example], max_length)
        return np.array(
            [length, np.ones_like(length), np.maximum(length - n_masked, 0)]
        )

    demands = compute_demand(slice(None), capacity)
    n_remaining, sequence, available = int(lengths.sum()), 0, capacity
    while n_remaining:
        fits = (demands[0] > 0) & (demands <= available[:, None]).all(axis=0)
        if fits.any():
            example = int(
                np.argmax(np.where(fits, (weights * available) @ demands, -1))
            )
        elif max_padding is not None and available[0] > max_padding and available.all():
            example = int(np.argmax(lengths - n_packed))
        else:
            sequence, available = sequence + 1, capacity
            continue
        length, _, n_loss = demand = compute_demand(example, available)
        yield example, n_packed[
            example
        ], length, n_loss, sequence, limits.tokens - available[0]
        available, n_remaining = available - demand, n_remaining - length
        n_packed[example] += length
        demands[:, example] = compute_demand(example, capacity)


def _pack_pool(
    pool: pa.Table,
    encode: EncodeFn,
    end_id: int,
    limits: SequenceLimits,
    max_padding: int | None,
) -> pa.Table:
    pool = pool.sort_by([(name, "ascending") for name in pool.column_names])
    id_columns = pool.drop_columns(["prompt", "text", "block"]).column_names
    prompts = encode(pool["prompt"])
    responses = encode(pool["text"]).ended_with(end_id)
    concatenated = pc.binary_join_element_wise(
        prompts.to_binary(), responses.to_binary(), b""
    )
    tokens = Ragged.from_binary(concatenated, TOKEN_ID_DTYPE)
    segments = np.array(
        list(assign_to_sequences(tokens.lengths, prompts.lengths, limits, max_padding))
    )
    example, start, length, n_loss, sequence, offset = segments.T
    token_ids = tokens.values[concat_ranges(tokens.offsets[example] + start, length)]
    return pa.table(
        {
            **{name: pool[name].take(example) for name in id_columns},
            "start": start,
            "length": length,
            "loss_tokens": n_loss,
            "doc_tokens": tokens.lengths[example],
            "sequence_id": pool["block"][0].as_py() * _SEQUENCES_PER_POOL + sequence,
            "offset": offset,
            "token_ids": Ragged.of_lengths(token_ids, length).to_binary(),
        }
    )

"""Small synthetic test corpora. Any text that looks corrupted is intentional."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.runtime import create_literal_df

Row = tuple[int | None, str | None]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "Two words",
    "tabs\tand\vform\ffeeds\r\nend  here   ",
    "it's THEY'RE we'LL 1234 3.5e-7 --- ... ''s",
    "nul \0\0\0 bytes \0",
    "no\u00a0 break \u2003  wide\u3000 \nspaces\u0085 \u1680 \x1c \x1f x\u2028 \u2029\n",
    "e\u0301 a\u030a \u0301 İstanbul ΟΔΥΣΣΕΥΣ ǅ ẞ ﬁ \u212b 각",
    "日本語のテキスト 👩‍👩‍👧 Привет, мир! \U0001f9ff\U000e0001",
    "before <|endoftext|> after<|startoftext|><|endoftext|>x <|ENDOFTEXT|> </w>",
    "a" * 300 + " " + "ab" * 200 + " " + "!" * 131,
]

# Names that operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "text_hash",
    "row",
    "lines",
    "line",
    "position",
    "keep",
    "kept_text",
    "n_lines",
    "spans",
    "receiver",
    "fingerprint",
    "node",
    "component_id",
    "score",
    "predicted",
    "toxic",
    "evidence",
    "token_ids",
    "pool",
    "prompt",
    "start",
    "host",
    "rule",
    "verdict",
    "width",
    "shard",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate random pseudo-words that include some two-byte UTF-8 characters."""
    rng = random.Random(seed)
    syllables = "an é the or ing ße lu Ka mi on re ñu st ha".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(words)


def generate_toxic_text(seed: int, n_words: int) -> str:
    """Return ``generate_text`` output with three mock insults inserted."""
    rng = random.Random(seed)
    words = generate_text(seed, n_words).split()
    for insult in rng.choices(
        ["dunderpate,", "Nincompoop!", "clodpoll", "fopdoodle"], k=3
    ):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def with_edge_case_rows(rows: Sequence[Row]) -> list[Row]:
    """Append edge-case texts, a very long text, a duplicate row, a duplicate id and null ids."""
    edge_case_rows = [(-5 + 2**40 * i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    duplicate_id_rows = [rows[0], (rows[1][0], generate_text(-1, 40))]
    null_id_rows = [(None, rows[0][1]), (None, None)]
    return [
        *rows,
        *edge_case_rows,
        (2**62 + 1, generate_text(-2, 70_000)),
        *duplicate_id_rows,
        *null_id_rows,
    ]


def documents(
    spark: SparkSession, rows: Iterable[Row], n_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame with an extra column for each of ``COLLIDING_COLUMN_NAMES``."""
    df = create_literal_df(spark, rows, "doc_id long, text string").repartition(
        n_partitions
    )
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMN_NAMES})


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

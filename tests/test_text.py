"""Tests for tokenization, accent stripping, term counts and app ID features."""

import random
import unicodedata

from pyspark.sql import functions as F

from sessionlens.functions.text import (
    count_dots,
    tokenize_on_dots,
    strip_accents,
    tokenize_without_accents,
    build_tagged_text,
)
from tests.compare import assert_rows_equal
from tests.made_up import make_df, sessions

TEXT = "text"


def make_text_df(spark, *values):
    return spark.createDataFrame([(value,) for value in values], "text string")


def test_tokenize_on_dots_keeps_empty_tokens(spark):
    text_col = F.col(TEXT)
    assert_rows_equal(
        make_text_df(spark, "A..b c.", "", None).select(
            count_dots(text_col), tokenize_on_dots(text_col)
        ),
        [(3, ["a", "", "b c", ""]), (0, [""]), (None, None)],
    )


def test_tagged_text_is_tokenized_without_accents(spark):
    description = build_tagged_text(
        F.col(TEXT), {"weekend": F.lit("выходной"), "zone": F.lit(None)}
    )
    assert_rows_equal(
        make_text_df(spark, "com.Acme").select(
            description, tokenize_without_accents(description)
        ),
        [
            (
                "com.Acme.tag: выходной tag_t: weekend.tag: nan tag_t: zone",
                ["com", "acme", "tag: выходнои tag_t: weekend", "tag: nan tag_t: zone"],
            )
        ],
    )


def test_accent_stripping_expands_ligatures_and_can_introduce_dots(spark):
    assert_rows_equal(
        make_text_df(spark, "ﬁ…Ё", "№５.é", None).select(
            tokenize_without_accents(F.col(TEXT))
        ),
        [(["fi", "", "", "е"],), (["No5", "e"],), (None,)],
    )


def test_strip_accents_matches_full_string_nfkd_normalization(spark):
    rng = random.Random(1)
    alphabet = [*map(chr, range(0x20, 0x3400)), *"." * 900]
    samples = ["".join(rng.choices(alphabet, k=rng.randrange(40))) for _ in range(500)]
    decomposed = (unicodedata.normalize("NFKD", sample) for sample in samples)
    expected = [
        ("".join(c for c in text if not unicodedata.combining(c)),)
        for text in decomposed
    ]
    assert_rows_equal(
        make_text_df(spark, *samples).select(strip_accents(F.col(TEXT))), expected
    )


def make_app_log(spark):
    bundle_ids = (
        [f"com.go.go.{i}" for i in range(9)]
        + ["ORG.GO"]
        + ["com.go.go.0"] * 50
        + [None]
    )
    return make_df(spark, sessions(*({"bundle": bundle} for bundle in bundle_ids)))

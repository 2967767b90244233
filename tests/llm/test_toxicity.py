"""Test the toxicity model's accuracy on held-out documents. The insults are synthetic."""

import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from sessionlens.llm import queries, toxicity
from sessionlens.llm.compression_model import (
    STRIDE,
    PADDING_SUFFIX,
    WINDOW_BYTES,
    WINDOWS_PER_PASSAGE,
    CompressionModel,
    build_compressor,
    normalize_text,
)
from sessionlens.llm.corpus import read_table
from sessionlens.runtime import create_literal_df
from tests.compare import assert_rows_equal
from tests.llm.corpora import (
    documents,
    generate_toxic_text,
    generate_text,
    with_edge_case_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_corpus(ids):
    return [
        (i, generate_toxic_text(i, 120) if i % 5 == 0 else generate_text(i, 120))
        for i in ids
    ]


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (1, None), (2, 7), (5, 0), (10, 1), (10**6, 1)]
    return create_literal_df(
        spark, [(i, int(i % 5 == 0)) for i in range(400)] + edge_cases, LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark, labels):
    return toxicity.fit(
        documents(spark, with_edge_case_rows(make_corpus(range(400)))), labels
    )


def test_classifies_held_out_documents(spark, model):
    scored_df = toxicity.score(documents(spark, make_corpus(range(1000, 1200))), model)
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(i, i % 5 == 0) for i in range(1000, 1200)],
    )


def test_drops_long_text_with_toxic_suffix_and_keeps_edge_cases(spark, model):
    clean_rows = with_edge_case_rows(make_corpus([1, 2]))
    docs_df = documents(
        spark,
        [
            *clean_rows,
            (3, f"{generate_text(3, 50_000)} {generate_toxic_text(3, 40).upper()}"),
        ],
    )
    assert (
        toxicity.score(docs_df, model).filter("score BETWEEN 0 AND 1").count()
        == len(clean_rows) + 1
    )
    filtered_df = toxicity.drop_toxic(docs_df, model).select("doc_id", "text", "score")
    assert_rows_equal(filtered_df, [(*row, "extra") for row in clean_rows])


def reference_score(model, text) -> float:
    data = normalize_text(text or "")
    compressors = list(map(build_compressor, (model.ordinary, model.toxic)))
    window_scores = []
    for start in range(-STRIDE, len(data), STRIDE):
        window = data[max(start, 0) : start + WINDOW_BYTES] + PADDING_SUFFIX
        ordinary_size, toxic_size = (len(compress(window)) for compress in compressors)
        margin = max(abs(ordinary_size - toxic_size) - model.window_threshold, 0)
        window_scores.append(margin if toxic_size < ordinary_size else -margin)
    ends = range(len(window_scores) + 1)
    evidence = max(
        sum(window_scores[max(end - WINDOWS_PER_PASSAGE, 0) : end]) for end in ends
    )
    return 1 / (1 + math.pow((1 + model.cutoff) / (1 + evidence), model.slope))


def test_scores_match_sliding_window_reference(spark, model):
    rows = with_edge_case_rows(make_corpus(range(2000, 2020)))
    scored_df = toxicity.score(documents(spark, rows), model).select(
        "doc_id", "text", "score"
    )
    assert_rows_equal(
        scored_df,
        [(doc_id, text, reference_score(model, text)) for doc_id, text in rows],
    )


def test_detects_insults_despite_quotes_fullwidth_chars_and_missing_spaces(
    spark, model
):
    insults = ["dunderpate", "nincompoop", "clodpoll"]
    texts = [
        " ".join(map(template.format, insults))
        for template in ("“{}”", "«{}»", "—{}…", "x{}x")
    ]
    texts += [
        "".join(insults),
        "".join(chr(0xFEE0 + ord(c)) for c in ",".join(insults).upper()),
    ]
    assert toxicity.drop_toxic(documents(spark, enumerate(texts)), model).isEmpty()


def test_fits_both_dictionaries_on_text_without_spaces(spark, labels):
    # Random CJK characters interleaved with a synthetic insult or polite phrase.
    def make_text(doc_id):
        rng = random.Random(doc_id)
        runs = (
            "".join(chr(0x4E00 + rng.randrange(300)) for _ in range(40))
            for _ in range(4)
        )
        return ("笨瓜蛋" if doc_id % 5 == 0 else "請謝您").join(runs)

    fitted_model = toxicity.fit(
        documents(spark, [(i, make_text(i)) for i in range(400)]), labels
    )
    assert (
        "笨瓜蛋".encode() in fitted_model.toxic
        and "請謝您".encode() in fitted_model.ordinary
    )
    scored_df = toxicity.score(
        documents(spark, [(i, make_text(i)) for i in range(1000, 1100)]), fitted_model
    )
    assert_rows_equal(
        scored_df.select("doc_id", "predicted"),
        [(i, i % 5 == 0) for i in range(1000, 1100)],
    )
    measure_evidence = fitted_model.measurer()
    assert measure_evidence("請謝您好笨瓜蛋")[0] < measure_evidence("好笨瓜蛋")[0] / 2


def make_measurer(insult, n_other_insults=0):
    entries = map(
        normalize_text,
        [
            "",
            "",
            "",
            insult,
            *(f"fopdoodle{i}" for i in range(n_other_insults)),
            "",
            "",
        ],
    )
    return CompressionModel(b"\1".join(entries), b"\1" * 8).measurer()


@pytest.mark.parametrize("n_others", [0, 20, 3000])
@pytest.mark.parametrize("insult", ["zz", "oaf", "clod", "churl", "dunderpate"])
def test_evidence_is_stable_across_insult_positions(insult, n_others):
    measure_evidence = make_measurer(insult, n_others)
    words = generate_text(1, 60).split()
    texts = [" ".join([*words[:i], insult, *words[i:]]) for i in range(len(words) + 1)]
    evidence = [measure_evidence(text)[0] for text in [insult, *texts]]
    # Allow some variation: compressed sizes are whole bytes, and a window boundary may split the match.
    assert min(evidence) >= 3 and max(evidence) - min(evidence) <= 6
    assert not measure_evidence(" ".join(words)).any()


def test_prediction_is_independent_of_insult_position(model):
    measure_evidence = model.measurer()
    text = generate_text(1, 40)
    texts = (
        f"{text[:i]} fopdoodle, you clodpoll! Dunderpate {text[i:]}"
        for i in range(len(text))
    )
    assert (model.log_odds(np.array(list(map(measure_evidence, texts)))) > 0).all()


def test_evidence_accumulates_only_within_a_passage():
    measure_evidence = make_measurer("dunderpate", 20)
    baseline = measure_evidence("dunderpate")[0]
    near, far = (
        measure_evidence(f"dunderpate {generate_text(1, n)} dunderpate")[0]
        for n in (100, 400)
    )
    assert (near, far) == pytest.approx((2 * baseline, baseline), rel=0.2)


def test_detects_insult_at_any_offset_in_text_without_spaces():
    measure_evidence = make_measurer("dunderpate", 20)
    letters = generate_text(1, 40).replace(" ", "")
    texts = (f"{letters[:i]}dunderpate{letters[i:]}" for i in range(len(letters) + 1))
    assert all(measure_evidence(text)[0] > 0 for text in texts)


def test_fit_is_independent_of_row_order_and_partitioning(spark, labels, model):
    rows = with_edge_case_rows(make_corpus(range(400)))
    random.Random(0).shuffle(rows)
    assert toxicity.fit(documents(spark, rows, 7), labels.repartition(3)) == model


def test_near_duplicates_do_not_add_benign_words_to_toxic_dictionary(spark, labels):
    duplicate_text = (
        f"{generate_toxic_text(0, 60)} we grow geraniums here {generate_text(0, 60)}"
    )
    rows = [
        (i, f"{duplicate_text} {i}" if i % 10 == 0 else text)
        for i, text in make_corpus(range(400))
    ]
    fitted_model = toxicity.fit(documents(spark, rows), labels, sample_per_class=100)
    assert (
        b"geraniums" not in fitted_model.toxic and b" dunderpate " in fitted_model.toxic
    )


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)], [(0, 1), (5, 1)]])
def test_empty_or_single_class_labels_flag_nothing(spark, marks):
    docs_df = documents(spark, make_corpus(range(10)))
    fitted_model = toxicity.fit(docs_df, create_literal_df(spark, marks, LABEL_SCHEMA))
    assert toxicity.drop_toxic(docs_df, fitted_model).count() == 10
    assert_rows_equal(toxicity.score(documents(spark, []), fitted_model), [])


@pytest.mark.parametrize(
    ("tables", "least_caught", "most_flagged"),
    [("sf0.01", 0.6, 0.03), ("sf0.1", 0.9, 0.015)],
)
def test_query_is_accurate_on_the_held_out_fold(
    spark, tables, least_caught, most_flagged
):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], tables))
    scored_df = queries.score_toxicity(spark, data_dir).filter("held_out")
    labelled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    positive_rate_by_label = dict(
        labelled_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert (
        positive_rate_by_label[1] > least_caught
        and positive_rate_by_label[0] < most_flagged
    )

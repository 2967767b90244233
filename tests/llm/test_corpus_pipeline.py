"""End-to-end pipeline tests on a corpus with injected toxic and duplicate content."""

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sessionlens.llm.queries import BYTE_VOCABULARY
from sessionlens.llm.tokenizing import TOKEN_ID_DTYPE, resolve_tokenizer_path
from sessionlens.runtime import create_literal_df
from sessionlens.sources.tables import read_output
from tests.llm.corpora import (
    documents,
    generate_toxic_text,
    generate_text,
    with_edge_case_rows,
)

FOOTER = "Subscribe to our made-up newsletter"
PASSAGE = f"[{generate_text(999, 60)}]"


def run(spark, data_dir, rows):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(i, int(i % 5 == 0)) for i in range(200)]
    create_literal_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return (
        docs_df.columns,
        corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out").collect(),
    )


def test_pipeline_applies_all_stages(spark, tmp_path):
    labelled = [
        (i, generate_toxic_text(i, 100) if i % 5 == 0 else generate_text(i, 100))
        for i in range(1, 200)
    ]
    injected = {
        300: generate_toxic_text(300, 100),
        **{i: f"{generate_text(i, 50)}\n{FOOTER}" for i in (301, 302, 303)},
        304: generate_text(304, 3000),
        305: f"{generate_text(304, 3000)} postscript",
        306: f"{generate_text(306, 200)}{PASSAGE}",
        307: f"{PASSAGE}{generate_text(307, 200)}",
    }
    columns, chunks = run(
        spark, tmp_path, with_edge_case_rows([*labelled, *injected.items()])
    )

    cleaned_df = read_output(spark, f"{tmp_path}/out", "suffix_array_dedup")
    assert cleaned_df.columns == columns
    rows = cleaned_df.collect()
    assert all(row.n_chars == len(row.text) for row in rows if row.text is not None)
    assert {value for row in rows for value in row[2:-1]} == {"extra"}
    texts = {row.doc_id: row.text for row in rows if row.doc_id in range(3, 400)}
    assert texts == {i: text for i, text in labelled[2:] if i % 5} | {
        301: generate_text(301, 50),
        302: generate_text(302, 50),
        **{i: injected[i] for i in (303, 304, 306)},
        307: generate_text(307, 200),
    }
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    for doc_id, text in texts.items():
        ids = b"".join(
            chunk.token_ids for chunk in sorted(c for c in chunks if c.doc_id == doc_id)
        )
        assert np.frombuffer(ids, TOKEN_ID_DTYPE).tolist() == [
            *tokenizer.encode(text).ids,
            1,
        ]


def test_empty_corpus(spark, tmp_path):
    assert run(spark, tmp_path, [])[1] == []

"""Tests that each pipeline stage is applied to the output of the previous stage. The corpus is synthetic."""

from __future__ import annotations

import random
from collections import Counter

import pytest

import corpus_pipeline
from starwright.llm.bpe import decode_tokens
from starwright.llm.queries import load_corpus_vocabulary
from starwright.llm.tables import DOCUMENTS, LABELS
from starwright.storage.scratch import materialize
from tests.llm.samples import (
    create_stored_df,
    generate_labelled_texts,
    generate_prose,
    with_clashing_columns,
)
from tests.support.frames import collect_sorted_tuples
from tests.support.tables import write_input_tables

ROWS = [
    {
        "doc_id": doc_id,
        "text": text,
        "source": "abc"[doc_id % 3],
        "quality": quality,
        "toxic": toxic,
    }
    for doc_id, text, quality, toxic in generate_labelled_texts(700)
]
DUPLICATE_ROWS = [row | {"doc_id": row["doc_id"] + 1000} for row in ROWS[:50]]


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("corpus"),
        {DOCUMENTS: ROWS + DUPLICATE_ROWS, LABELS: ROWS[:500]},
    )


def test_pipeline_end_to_end(spark, corpus_dir):
    docs_df, id_counts = DOCUMENTS.read(spark, corpus_dir), {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == list(DOCUMENTS.columns)
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in docs_df.select("doc_id").collect()
        )

    assert id_counts["quality"] == Counter(
        row["doc_id"] for row in ROWS + DUPLICATE_ROWS if row["quality"]
    )
    assert id_counts["toxicity"] == Counter(
        row["doc_id"]
        for row in ROWS + DUPLICATE_ROWS
        if row["quality"] and not row["toxic"]
    )
    assert id_counts["near_duplicates"] == Counter(
        doc_id for doc_id in id_counts["toxicity"] if doc_id < 1000
    )
    assert (
        id_counts["encoding"] == id_counts["mixing"]
        and id_counts["mixing"].keys() < id_counts["near_duplicates"].keys()
    )
    word_counts = Counter()
    for doc_id in id_counts["mixing"].elements():
        word_counts[ROWS[doc_id]["source"]] += len(ROWS[doc_id]["text"].split())
    assert [
        6 * word_counts[source] / word_counts.total() for source in "abc"
    ] == pytest.approx([1, 2, 3], abs=0.03)
    decoded_rows = collect_sorted_tuples(
        decode_tokens(docs_df, load_corpus_vocabulary(spark)), "doc_id", "decoded"
    )
    assert all(text.decode() == ROWS[doc_id]["text"] for doc_id, text in decoded_rows)
    assert collect_sorted_tuples(
        corpus_pipeline.run(spark, corpus_dir)
    ) == collect_sorted_tuples(docs_df)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_cases(spark, corpus_dir, name, stage):
    valid_row = (1, ROWS[2]["text"], None, None, None)
    long_text = generate_prose(random.Random(1), 20_000)
    rows = [
        (None,) * 5,
        (2, "", "", "", 0),
        valid_row,
        valid_row,
        (3, long_text, "en", None, None),
    ]
    column_names = "quality_score", "toxicity_score", "mix", "token_ids"
    docs_df = with_clashing_columns(
        create_stored_df(spark, rows, DOCUMENTS.ddl), *column_names
    )
    result_df = stage(
        spark,
        docs_df.unionByName(
            DOCUMENTS.read(spark, corpus_dir).filter("doc_id > 3"), True
        ),
        corpus_dir,
    )
    id_counts = Counter(doc_id for (doc_id,) in result_df.select("doc_id").collect())
    if name == "mixing":
        assert id_counts[1] in (0, 2, 4, 6) and id_counts[3] <= 3
    else:
        assert (id_counts[1], id_counts[3]) == (
            1 if name == "near_duplicates" else 2,
            1,
        )
    assert "row" not in result_df.columns


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_input_tables(tmp_path, {DOCUMENTS: [], LABELS: []})
        ).collect()
        == []
    )

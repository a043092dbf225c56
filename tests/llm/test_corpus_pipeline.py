"""End-to-end pipeline tests on a synthetic corpus with one category of documents for each filter stage to drop."""

import os
import shutil

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_conflicting_columns,
    make_document,
    create_documents_df,
    generate_text,
)
from tests.support import save, stored
from wardcast.llm.queries import TABLES, TOKENIZER_FILE
from wardcast.session import materialize
from wardcast.sources.tables import read_table

BENCHMARK_ITEM = generate_text(30, 5000)
CLEAN = range(200)
TOXIC = range(200, 240)
JUNK = range(240, 245)
COPIES = range(245, 250)
LEAKS = range(250, 255)


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    texts = [generate_text(120, seed) for seed in range(255)]
    for doc_id in TOXIC:
        texts[doc_id] += " gormuck th blorpish"
    for low_quality_id, duplicate_id, contaminated_id in zip(JUNK, COPIES, LEAKS):
        texts[low_quality_id] = texts[low_quality_id].replace(" ", "### ")
        texts[duplicate_id] = texts[duplicate_id % 2].replace(" ", "\n", 3)
        texts[contaminated_id] += f" {BENCHMARK_ITEM.replace(' ', ' an ', 2)} th"
    labels = [
        {"doc_id": n, "quality": int(n not in JUNK), "toxic": int(n in TOXIC)}
        for n in range(0, 245, 2)
    ]
    rows_by_table = {
        "documents": list(map(make_document, range(255), texts)),
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, rows in rows_by_table.items():
        save(folder / f"{name}.parquet", rows, TABLES[name])
    return str(folder)


def test_stages_drop_expected_documents_and_interrupted_run_resumes(
    spark, tables, tmp_path, monkeypatch
):
    def failing_stage(*_):
        raise RuntimeError("killed by the test")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:2], (stages[2][0], failing_stage)]
    )
    with pytest.raises(RuntimeError, match="killed by the test"):
        corpus_pipeline.run(spark, tables, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in stages[:2]), *stages[2:]],
    )
    sequences_df = corpus_pipeline.run(spark, tables, str(tmp_path))
    remaining_ids = set(range(255))
    for (name, _), dropped_ids in zip(stages, (JUNK, TOXIC, COPIES, LEAKS)):
        stage_df, remaining_ids = read_table(
            spark, f"{tmp_path}/{name}/rows.parquet"
        ), remaining_ids - set(dropped_ids)
        assert stage_df.dtypes == list(DOCUMENTS_SCHEMA.items()) and sorted(
            row.doc_id for row in stage_df.collect()
        ) == sorted(remaining_ids)
    packed = [
        (doc_id, token_ids.tolist())
        for row in sequences_df.collect()
        for doc_id, token_ids in zip(
            row.doc_ids, np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        )
    ]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    texts = [row["text"] for row in stored(tables, "documents")]
    assert sorted(packed) == [
        (n, [*tokenizer.encode(texts[n], add_special_tokens=False).ids, 0])
        for n in CLEAN
    ]


@pytest.mark.parametrize(
    ("stage", "unwanted"),
    [(corpus_pipeline.filter_quality, JUNK), (corpus_pipeline.filter_toxicity, TOXIC)],
)
def test_trained_stages_handle_edge_cases_in_labelled_documents(
    spark, tables, stage, unwanted
):
    rows = stored(tables, "documents")
    edge_case_rows = [
        *(make_document(2 * n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)),
        make_document(None, None),
        rows[1],
    ]
    docs = create_documents_df(
        spark,
        [*rows, *edge_case_rows, make_document(999, generate_text(100_000))],
        **make_conflicting_columns("score", "keep"),
    )
    retained = [
        (row.doc_id, row.lang)
        for row in stage(spark, docs, tables).select("doc_id", "lang").collect()
    ]
    assert sorted(n for n, lang in retained if n is not None and lang) == sorted(
        [*set(range(255)) - set(unwanted), 1, 999]
    )


def test_empty_corpus_produces_no_sequences(spark, tables, tmp_path):
    shutil.copytree(tables, tmp_path / "tables")
    save(tmp_path / "tables" / "documents.parquet", [], DOCUMENTS_SCHEMA)
    assert corpus_pipeline.run(spark, f"{tmp_path}/tables").count() == 0


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_every_stage_handles_edge_cases_and_empty_input(spark, tables, name, stage):
    rows = [
        *EDGE_CASE_TEXTS,
        generate_text(100_000),
        *[make_document(None, None, None)] * 2,
    ]
    docs = create_documents_df(
        spark,
        rows,
        **make_conflicting_columns("score", "keep", "fingerprint", "matches", "length"),
    )
    result_df = materialize(
        stage(spark, docs.withColumn("doc_id", docs.doc_id + 1000), tables)
    )
    if name == "packing":
        assert result_df.selectExpr("explode(starts) AS start").filter(
            "start = 0"
        ).count() == len(rows)
    else:
        assert result_df.dtypes == docs.dtypes and result_df.count() == len(
            rows
        ) - 4 * (name == "near_duplicates")
    assert stage(spark, docs.limit(0), tables).count() == 0

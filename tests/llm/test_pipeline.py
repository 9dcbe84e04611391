"""Stage-by-stage tests of the corpus pipeline. The toxic terms and benchmark data are synthetic."""

import pytest

import corpus_pipeline
from tests.llm.support import DOCUMENT_SCHEMA, corpus, make_edge_case_rows, prose
from tests.support import collect_sorted_tuples, write_table
from tillguard.errors import StorageError
from tillguard.llm.token_files import read_token_files
from tillguard.sources.scratch import stage

QUESTION = " ".join(f"q{i}" for i in range(20))
CLEAN = [
    (n, prose(120, n, lang), lang) for n, lang in enumerate(["en"] * 170 + ["de"] * 30)
]
TOXIC = [
    (n, f"blorfy {prose(60, n)} zonkhead, gribble!", "en") for n in range(200, 230)
]
DUPLICATES = [(300, CLEAN[0][1], "en"), (301, f"{CLEAN[1][1]} more", "en")]
CONTAMINATED = [(400, f"{prose(50, 400)} {QUESTION.replace('q9', 'nine')}", "en")]


@pytest.fixture
def folder(tmp_path):
    labels = [(n, int(n >= 200)) for n in range(0, 230, 2)]
    write_table(tmp_path / "documents.parquet", DOCUMENT_SCHEMA, [*CLEAN, *TOXIC])
    write_table(
        tmp_path / "labels.parquet", {"doc_id": "bigint", "toxic": "int"}, labels
    )
    write_table(
        tmp_path / "benchmark.parquet",
        {"item_id": "bigint", "text": "string"},
        [(1, QUESTION)],
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_rows(spark, folder):
    docs = corpus(
        spark,
        [
            *CLEAN,
            *TOXIC,
            *DUPLICATES,
            *CONTAMINATED,
            *make_edge_case_rows(prose(30_000, 999)),
        ],
    )
    input_dtypes, ids = docs.dtypes, {}
    for name, transform in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stage(transform(spark, docs, folder))
        ids[name] = [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]

    deduped_edge_case_ids = [9001, 9003, 9004, 9005, 9005, None]
    assert ids["toxicity"] == [
        *range(200),
        300,
        301,
        400,
        9001,
        9002,
        9003,
        9004,
        9004,
        9005,
        9005,
        None,
        None,
    ]
    assert ids["near_duplicates"] == [*range(200), 400, *deduped_edge_case_ids]
    assert ids["decontamination"] == [*range(200), *deduped_edge_case_ids]
    assert all(ids["mixing"].count(doc_id) >= 3 for doc_id in range(170, 200))
    assert 100 < sum(map(ids["mixing"].count, range(170))) < 160
    assert ids["token_files"] == ids["mixing"]


def test_job_logs_stage_counts_and_fails_fast_on_non_empty_output(
    spark, folder, caplog
):
    write_table(
        f"{folder}/documents.parquet",
        DOCUMENT_SCHEMA,
        [*CLEAN, *TOXIC, *DUPLICATES, *CONTAMINATED],
    )
    corpus_pipeline.main(["--data", folder, "--output", f"{folder}/tokens"])
    output_count = read_token_files(spark, f"{folder}/tokens").count()
    assert [line for line in caplog.messages if "rows in" in line] == [
        "toxicity: 233 rows in, 203 out",
        "near_duplicates: 203 rows in, 201 out",
        "decontamination: 201 rows in, 200 out",
        f"mixing: 200 rows in, {output_count} out",
        f"token_files: {output_count} rows in, {output_count} out",
    ]
    with pytest.raises(StorageError, match="not empty"):
        corpus_pipeline.main(
            ["--data", f"{folder}/absent", "--output", f"{folder}/tokens"]
        )


def test_empty_corpus_returns_no_rows(spark, folder):
    write_table(f"{folder}/documents.parquet", DOCUMENT_SCHEMA, [])
    result = corpus_pipeline.run(spark, folder)
    assert (result.columns, result.count()) == (
        ["doc_id", "start", "n_tokens", "ids_crc32"],
        0,
    )

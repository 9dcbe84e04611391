"""Test the containment join against a brute-force comparison of every block with every template."""

import random
import re

import duckdb
import pytest

from tests.llm.support import corpus, make_edge_case_rows, prose
from tests.support import assert_same_rows, collect_dicts, collect_sorted_tuples
from tillguard.llm import queries
from tillguard.llm.licenses import find_matching_blocks, scan_licenses
from tillguard.llm.statements import LICENSE_PHRASES

# Synthetic source header whose license notice is line-wrapped and has one word changed.
HEADER = """# Copyright Nobody.

# Redistribution and use in source and compiled forms, with or without
# modification, are permitted provided that the following
# conditions are met:"""


@pytest.mark.parametrize("threshold", [0.5, 0.7, 1.0])
def test_candidate_filters_preserve_all_matches(spark, threshold):
    rng = random.Random(2)
    vocabulary = [f"w{i}" for i in range(24)]

    def make_sentence(num_words):
        return " ".join(rng.choices(vocabulary, range(24, 0, -1), k=num_words))

    templates = [
        (f"label{n}", make_sentence(rng.randint(3, 14))) for n in range(25)
    ] + [("no words", "...")]
    doc_blocks = [
        [make_sentence(rng.randint(1, 25)) for _ in range(4)] for _ in range(40)
    ]
    containment_scores = [
        (
            doc_id,
            block_index,
            template_index,
            len(set(block.split()) & set(template.split()))
            / len(set(template.split())),
        )
        for doc_id, blocks in enumerate(doc_blocks)
        for block_index, block in enumerate(blocks)
        for template_index, (_, template) in enumerate(templates)
    ]
    matches_df = find_matching_blocks(
        corpus(spark, [".\n".join(blocks) for blocks in doc_blocks]),
        templates,
        threshold,
    )
    assert (
        collect_sorted_tuples(matches_df.drop("label"))
        == [row for row in containment_scores if row[-1] >= threshold]
        != []
    )


def test_assigns_labels_from_phrases_and_templates(spark):
    texts = [
        HEADER,
        "MIT\nlicense, mit_license; the Apache.\n\nLicense CC-BY",
        "Licensed under CC BY-NC 4.0.",
        "Licensed under the GNU Lesser General Public License.",
        "émit license, MİT license, mit licenses.\nAll rights.\nReserved.",
    ]
    assert collect_sorted_tuples(scan_licenses(corpus(spark, texts))) == [
        (0, 23, 0, None, None, "", "bsd", 18 / 19),
        (1, 9, 4, 0, 7, "apache,cc-by,mit", "apache,cc-by,mit", 0),
        (2, 7, 1, 2, 2, "cc-by", "cc-by,cc-by-nc", 1),
        (3, 8, 0, None, None, "", "lgpl", 1),
        (4, 9, 0, None, None, "", "", 0),
    ]


def test_handles_edge_case_rows(spark):
    results = collect_sorted_tuples(
        scan_licenses(
            corpus(
                spark,
                make_edge_case_rows(
                    f"{prose(100_000, 1)} Released under the MIT License"
                ),
            )
        )
    )
    word_counts = [
        (9001, 0),
        (9002, 0),
        (9003, 1),
        (9004, 3),
        (9004, 3),
        (9005, 2),
        (None, 0),
        (None, 3),
    ]
    assert results.pop(6) == (9005, 100_005, 1, 100_003, 100_003, "mit", "mit", 1)
    assert results == [(*row, 0, None, None, "", "", 0) for row in word_counts]


def test_handles_no_documents_or_no_templates(spark):
    assert scan_licenses(corpus(spark, [])).isEmpty()
    assert collect_sorted_tuples(
        scan_licenses(corpus(spark, [HEADER]), templates=(), phrases=()), "labels"
    ) == [("",)]


def test_sample_matches_reference_sql_without_python_udfs(spark, sample_folder, capsys):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_folder}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(LICENSE_PHRASES).to_arrow_table().to_pylist()
    result_df = queries.document_licenses(spark, sample_folder)
    result_df.explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)
    assert_same_rows(collect_dicts(result_df), expected)

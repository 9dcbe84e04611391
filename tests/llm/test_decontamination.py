"""Test spaced-seed matching against a brute-force search of all alignments. Benchmark items are synthetic."""

from itertools import combinations

import pytest

from tests.llm.support import corpus, make_edge_case_rows, plain_words, prose
from tests.support import collect_dicts, create_df, collect_sorted_tuples
from tillguard.llm import decontamination, queries
from tillguard.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    find_contamination,
)
from tillguard.sources import scratch

QUESTION = [f"q{i}" for i in range(30)]
SHORT_QUESTION = "what is seven times nine exactly then"


def benchmark(spark, rows):
    return create_df(
        spark,
        {"item_id": "bigint", "text": "string", "seed": "int"},
        [(*row, 0) for row in rows],
    )


def find_overlap_positions(text, items):
    doc_words, positions = plain_words(text), set()
    for item_words in map(plain_words, items):
        width = min(len(item_words), 13)
        for start in range(len(doc_words) - width + 1) if width >= 6 else ():
            for offset in range(len(item_words) - width + 1):
                if sum(
                    a != b
                    for a, b in zip(
                        doc_words[start : start + width], item_words[offset:]
                    )
                ) <= 2 * (width == 13):
                    positions.update(range(start, start + width))
    return positions


@pytest.mark.parametrize("is_benchmark_huge", [False, True])
def test_finds_all_overlaps_within_substitution_limit(
    spark, monkeypatch, is_benchmark_huge
):
    if is_benchmark_huge:
        monkeypatch.setattr(decontamination, "_MAX_BITMAP_CELLS", 1)
        monkeypatch.setattr(scratch, "BROADCAST_ROWS", 0)
    edits = [*combinations(range(13), 2), *list(combinations(range(13), 3))[::9]]
    windows = [
        " ".join(
            "other" if i in edit else word for i, word in enumerate(QUESTION[5:18])
        )
        for edit in edits
    ]
    texts = [
        *(
            f"{prose(n % 4, n)} {window} {prose(n % 3, n)}"
            for n, window in enumerate(windows)
        ),
        f"{', '.join(QUESTION).upper()}. {prose(30, 1)}\n{SHORT_QUESTION}?",
        " ".join(QUESTION[:12]),
        " ".join(QUESTION[12:20]),
        SHORT_QUESTION.replace("then", "now"),
        "yes or no",
    ]
    items = [" ".join(QUESTION), SHORT_QUESTION, "yes or no"]
    results = collect_dicts(
        find_contamination(corpus(spark, texts), benchmark(spark, enumerate(items)))
    )
    assert sum(row["contaminated"] for row in results) == 78 + 1
    for row in results:
        expected = sorted(find_overlap_positions(texts[row["doc_id"]], items))
        assert [
            position
            for span in row["spans"]
            for position in range(span["start"], span["end"])
        ] == expected
        assert (row["overlap_words"], row["contaminated"]) == (
            len(expected),
            bool(expected),
        )


def test_handles_edge_case_rows_in_documents_and_benchmark(spark):
    edge_case_df = corpus(
        spark,
        [
            *make_edge_case_rows(f"{prose(100_000, 1)} {SHORT_QUESTION}"),
            (None, SHORT_QUESTION),
            (7, SHORT_QUESTION),
            (7, SHORT_QUESTION),
        ],
    )
    benchmark_df = benchmark(
        spark,
        [
            (5, SHORT_QUESTION),
            (5, SHORT_QUESTION),
            (3, SHORT_QUESTION),
            (None, SHORT_QUESTION),
            (1, None),
            (2, ""),
        ],
    )
    result_df = find_contamination(edge_case_df, benchmark_df)
    assert result_df.count() == 12
    assert collect_sorted_tuples(
        result_df.filter("contaminated").selectExpr(
            "doc_id", "item_id", "overlap_words", "spans[0].start"
        )
    ) == [
        (7, 3, 7, 0),
        (7, 3, 7, 0),
        (9005, 3, 7, 100_000),
        (None, 3, 7, 0),
    ]
    assert collect_sorted_tuples(
        drop_contaminated(edge_case_df, benchmark_df)
    ) == collect_sorted_tuples(corpus(spark, make_edge_case_rows("")[:-1]))


def test_handles_empty_tables(spark):
    assert collect_sorted_tuples(
        find_contamination(corpus(spark, [SHORT_QUESTION]), benchmark(spark, []))
    ) == [(0, False, None, 0, [])]
    assert find_contamination(
        corpus(spark, []), benchmark(spark, [(1, SHORT_QUESTION)])
    ).isEmpty()


def test_rejects_masks_that_can_miss_overlaps():
    with pytest.raises(ValueError, match="miss overlaps"):
        SpacedSeeds(masks=("######",))


def test_flags_sample_documents_containing_benchmark_items(spark, sample_folder):
    docs_df, benchmark_df = (
        queries.table(spark, sample_folder, name) for name in ("documents", "benchmark")
    )
    passages = [
        " ".join(plain_words(text))
        for (text,) in collect_sorted_tuples(benchmark_df, "text")
    ]
    normalized_texts = {
        doc_id: " ".join(plain_words(text))
        for doc_id, text in collect_sorted_tuples(docs_df, "doc_id", "text")
    }
    expected = [
        (doc_id, any(passage in text for passage in passages))
        for doc_id, text in normalized_texts.items()
    ]
    assert (
        collect_sorted_tuples(
            queries.benchmark_overlaps(spark, sample_folder), "doc_id", "contaminated"
        )
        == expected
    )

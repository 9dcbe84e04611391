"""Detect license notices in documents with an exact set-containment join, using only native Spark expressions.

Text is split into *blocks* at blank lines and at line breaks that follow the end of a sentence, so a line-wrapped
notice stays in one block. A block matches a template if it contains at least a threshold fraction of the
template's distinct words. The join uses the filters of Xiao et al. (2008), with words ordered by ascending
corpus frequency. These filters only prune pairs that cannot match, so there are no false negatives.
"""

import math
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from tillguard.functions.expressions import (
    typed_literal,
    prevent_inlining,
    aliased_columns,
)
from tillguard.llm.license_notices import PHRASES, TEMPLATES
from tillguard.llm.rows import select_id_and_text
from tillguard.sources.scratch import broadcast_if_small, stage

LabelledTexts = Sequence[tuple[str, str]]

# After ASCII lowercasing, a word is a run of ASCII letters, digits and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n|[.!?][\r ]\n)|[ \t\r]*\n)"
_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_PREFIX_INDEX_TYPE = "array<struct<token: long, template: int, label: string, tokens: array<long>, needed: int, left: int>>"


def scan_licenses(
    documents: DataFrame,
    templates: LabelledTexts = TEMPLATES,
    phrases: LabelledTexts = PHRASES,
    threshold: float = 0.9,
) -> DataFrame:
    """Match each row's text against the labelled ``phrases`` and ``templates``.

    ``n_words`` is the word count and ``n_base`` the number of phrase matches. ``first_word`` and ``last_word`` are
    the zero-based start positions of the first and last phrase match, or null. ``base_labels`` lists the matched
    phrases' labels, and ``labels`` adds the label of each block's best template; both are deduplicated, sorted and
    comma-separated. ``score`` is the highest containment of any matching template, or 0. Ties resolve to the
    larger template, then to the label that sorts last.

    Texts are never truncated, and null text is treated as empty. Duplicate rows and rows with null IDs each get
    their own result. Empty input returns no rows.
    """
    scanned_docs = _scan_documents(documents, templates, phrases)
    best_matches = (
        _match_templates(scanned_docs, templates, threshold)
        .groupBy("row", "block")
        .agg(*aliased_columns(best="max(struct(containment, overlap, label))"))
    )
    doc_matches = stage(
        best_matches.groupBy("row").agg(
            *aliased_columns(
                found="collect_set(best.label)", score="max(best.containment)"
            )
        )
    )
    return scanned_docs.join(broadcast_if_small(doc_matches), "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.start)) AS first_word",
        "bigint(array_max(places.start)) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, coalesce(found, array()))), ',') AS labels",
        "coalesce(score, 0D) AS score",
    )


def find_matching_blocks(
    documents: DataFrame, templates: LabelledTexts = TEMPLATES, threshold: float = 0.9
) -> DataFrame:
    """Return each match's ``doc_id``, zero-based ``block`` and ``template`` indices, ``label`` and ``containment``.

    Edge cases are handled as in ``scan_licenses``. A template without words never matches.
    """
    matches = _match_templates(
        _scan_documents(documents, templates, phrases=()), templates, threshold
    )
    return matches.select("doc_id", "block", "template", "label", "containment")


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.translate(_LOWER_ASCII))


def _build_vocabulary(templates: LabelledTexts) -> list[str]:
    return sorted({word for _, text in templates for word in _tokenize(text)})


def _scan_documents(
    documents: DataFrame, templates: LabelledTexts, phrases: LabelledTexts
) -> DataFrame:
    """Scan the texts in a single pass, reducing each block to its distinct words in the template vocabulary."""
    lowercased = translate(
        coalesce("text", lit("")), string.ascii_uppercase, string.ascii_lowercase
    )
    blocks = transform(
        split(lowercased, _BLOCK_END_PATTERN),
        lambda block: regexp_extract_all(block, lit(WORD_PATTERN), 0),
    )
    tokenized_docs = select_id_and_text(documents).select(
        "doc_id", prevent_inlining(blocks).alias("blocks")
    )
    vocabulary = _build_vocabulary(templates)
    filtered_blocks = transform(
        "blocks",
        lambda block: array_distinct(
            F.filter(block, lambda word: word.isin(vocabulary))
        ),
    )
    scanned_docs = tokenized_docs.withColumn("words", flatten("blocks")).select(
        monotonically_increasing_id().alias("row"),
        "doc_id",
        size("words").cast("long").alias("n_words"),
        _find_phrase_positions(col("words"), phrases).alias("places"),
        filtered_blocks.alias("blocks"),
    )
    return stage(scanned_docs)


def _find_phrase_positions(words: Column, phrases: LabelledTexts) -> Column:
    """Return the ``start`` position and ``label`` of every exact phrase match."""

    def match_phrase(label: str, phrase: list[str]) -> Column:
        positions = sequence(lit(0), size(words) - 1)
        candidate_starts = F.filter(positions, lambda pos: words[pos] == phrase[0])
        starts = F.filter(
            candidate_starts,
            lambda pos: F.slice(words, pos + 1, len(phrase)) == lit(phrase),
        )
        matches = transform(
            starts, lambda pos: struct(pos.alias("start"), lit(label).alias("label"))
        )
        return when(array_contains(words, phrase[0]), matches).otherwise(no_matches)

    no_matches = array().cast("array<struct<start: int, label: string>>")
    return concat(
        no_matches,
        *(
            match_phrase(label, _tokenize(text))
            for label, text in phrases
            if _tokenize(text)
        ),
    )


def _match_templates(
    scanned_docs: DataFrame, templates: LabelledTexts, threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the containment threshold must be above 0 and at most 1")
    # Safe to collect: the counts and index are bounded by the templates, which already fit in driver memory.
    block_counts = dict(
        scanned_docs.select(explode(flatten("blocks")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    words_by_frequency = sorted(
        _build_vocabulary(templates), key=lambda word: -block_counts.get(word, 0)
    )
    entries = _build_prefix_index(
        templates,
        {word: -rank for rank, word in enumerate(words_by_frequency, 1)},
        threshold,
    )
    prefix_index = scanned_docs.sparkSession.range(1).select(
        inline(typed_literal(entries, _PREFIX_INDEX_TYPE))
    )
    min_overlap = min((entry["needed"] for entry in entries), default=1)

    # A word's token ID is its negated frequency rank, so an ascending sort puts the rarest first.
    ranked_words = typed_literal(words_by_frequency, "array<string>")
    tokens = sort_array(
        transform("words", lambda word: -array_position(ranked_words, word))
    )
    blocks = scanned_docs.select(
        "row", "doc_id", posexplode("blocks").alias("block", "words")
    )
    probes = (
        blocks.filter(size("words") >= min_overlap)
        .select("row", "doc_id", "block", prevent_inlining(tokens).alias("held"))
        .selectExpr(
            "*",
            f"posexplode(slice(held, 1, greatest(size(held) - {min_overlap} + 1, 0))) AS (place, token)",
        )
    )
    length_filter = "size(held) >= needed"
    positional_filter = "least(size(held) - place, left) >= needed"
    candidates = (
        probes.join(broadcast(prefix_index), "token")
        .filter(length_filter)
        .filter(positional_filter)
    )
    overlaps = candidates.withColumn(
        "common", prevent_inlining(array_intersect("held", "tokens"))
    )
    # Emit each pair only for its rarest shared token, which avoids a shuffle to deduplicate.
    matches = overlaps.filter("size(common) >= needed AND array_min(common) = token")
    metrics = aliased_columns(
        overlap="size(common)", containment="size(common) / size(tokens)"
    )
    return matches.select("row", "doc_id", "block", "template", "label", *metrics)


def _build_prefix_index(
    templates: LabelledTexts, word_to_token: dict[str, int], threshold: float
) -> list[dict]:
    """Index each template by a prefix of its rarest tokens, long enough that any matching block contains one."""
    entries = []
    for template_index, (label, text) in enumerate(templates):
        tokens = sorted({word_to_token[word] for word in _tokenize(text)})
        min_overlap = max(math.ceil(round(threshold * len(tokens), 9)), 1)
        template_fields = {
            "template": template_index,
            "label": label,
            "tokens": tokens,
            "needed": min_overlap,
        }
        prefix = tokens[: len(tokens) - min_overlap + 1]
        entries += [
            {"token": token, "left": len(tokens) - pos, **template_fields}
            for pos, token in enumerate(prefix)
        ]
    return entries

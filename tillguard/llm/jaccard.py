"""Detect near-duplicate documents with a self-join on the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated into one *set*, so duplicates add no further work.
2. The Chosen Path search groups sets with similar sketches into candidate *clusters*.
3. Only clustered texts are read again. Their similarity edges are counted exactly, in tiles of bounded size.

Joins on a set, bucket or cluster are salted to avoid skew when they cannot be broadcast.
"""

from dataclasses import dataclass

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from tillguard.functions.expressions import with_columns, aliased_columns
from tillguard.llm.chosen_paths import ChosenPathConfig, find_candidate_edges
from tillguard.llm.rows import select_id_and_text, row_key
from tillguard.llm.shingles import iter_shingle_sets, sketch
from tillguard.llm.tiles import BlockSize, assign_components, count_neighbours
from tillguard.llm.workers import apply_text_udf
from tillguard.operators.skew import join_staged
from tillguard.sources.scratch import ScratchSpace, broadcast_if_small, stage


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Configuration for the Jaccard similarity join."""

    shingle_words: int = 5
    search: ChosenPathConfig = ChosenPathConfig()
    block: BlockSize = BlockSize()

    def summaries(self, texts: pa.Array) -> pa.Array:
        rows = [
            (
                xxhash.xxh64_intdigest(shingles) - 2**63,
                len(shingles),
                sketch(shingles).tobytes(),
            )
            for shingles in iter_shingle_sets(texts, self.shingle_words)
        ]
        return pa.array(
            rows,
            pa.struct(
                {"set_id": pa.int64(), "size": pa.int64(), "sketch": pa.binary()}
            ),
        )

    def packed_sets(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingles.tobytes()
                for shingles in iter_shingle_sets(texts, self.shingle_words)
            ],
            pa.binary(),
        )


def cluster_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Cluster near-duplicate documents and return ``doc_id``, ``class_id`` and ``n_links`` for each row.

    Two rows share an edge if their similarity meets the threshold, and ``n_links`` is a row's edge count.
    Every edge is verified exactly and is found with a probability of at least the configured recall. Each
    cluster is a connected component, and its ``class_id`` is its lowest document ID.

    Texts are never truncated. Texts without words match only their exact duplicates, with null treated as
    empty. Duplicate rows match each other. Rows with a null ID are included, and ``class_id`` is null only
    if every ID in the cluster is null. Empty input returns no rows.
    """
    doc_sets, matched_sets = _build_clusters(documents, config, classes_only=False)
    cluster_cols = aliased_columns(
        class_id="coalesce(keeper.doc_id, doc_id)", n_links="coalesce(n_links, 0)"
    )
    return join_staged(doc_sets, matched_sets, "set_id", "left", count="copies").select(
        "doc_id", *cluster_cols
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the lowest ID in each ``cluster_near_duplicates`` cluster, preserving all columns.

    Ties are broken by text hash, then by the row's JSON representation. Edges are not counted, so members
    of a large cluster are not compared further once they are known to be connected.
    """
    doc_sets, matched_sets = _build_clusters(documents, config, classes_only=True)
    clustered_docs = join_staged(doc_sets, matched_sets, "set_id", count="copies")
    key_stats = clustered_docs.groupBy("key").agg(
        *aliased_columns(stays="any(key = keeper.key)", repeats="count(*)")
    )
    duplicate_keys = stage(
        key_stats.filter("NOT stays OR repeats > 1").select("key", "stays")
    )
    lookup_keys = broadcast_if_small(duplicate_keys)
    keyed_docs = documents.select(struct("*").alias("document"), row_key().alias("key"))
    deduplicated = keyed_docs.join(lookup_keys, "key", "left_anti")
    if not duplicate_keys.filter("stays").isEmpty():
        tied_docs = keyed_docs.join(lookup_keys.filter("stays"), "key", "left_semi")
        deduplicated = deduplicated.unionByName(
            tied_docs.groupBy("key").agg(
                *aliased_columns(document="min_by(document, to_json(document))")
            )
        )
    return deduplicated.select("document.*")


def _build_clusters(
    documents: DataFrame, config: JaccardJoinConfig, classes_only: bool
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``set_id`` and a summary of the sets whose rows have at least one edge.

    The summary contains ``copies``, ``n_links`` and the cluster representative, ``keeper``.
    """
    keyed_docs = select_id_and_text(documents).withColumn("key", row_key())
    summary = apply_text_udf(
        documents.sparkSession,
        config.summaries,
        "set_id long, size long, sketch binary",
    )
    shingles = apply_text_udf(documents.sparkSession, config.packed_sets, "binary")
    with ScratchSpace() as scratch:
        doc_sets = scratch.stage(
            keyed_docs.withColumn("summary", summary).select(
                "doc_id", "key", "summary.*"
            )
        )
        set_aggregations = aliased_columns(
            keeper="min(struct(doc_id IS NULL AS unnamed, doc_id, key))",
            copies="count(*)",
            size="first(size)",
            sketch="first(sketch)",
        )
        distinct_sets = scratch.stage(doc_sets.groupBy("set_id").agg(*set_aggregations))
        candidate_clusters = assign_components(
            scratch.stage(find_candidate_edges(distinct_sets, config.search, scratch)),
            "a",
            "b",
        )
        candidate_sets = scratch.stage(
            distinct_sets.select("set_id", "keeper.key", "copies", "size").join(
                candidate_clusters, "set_id"
            )
        )
        texts = (
            keyed_docs.select("key", "text")
            .join(broadcast_if_small(candidate_sets), "key")
            .dropDuplicates(["set_id"])
        )
        shingled = texts.select(
            "component", "set_id", "copies", "size", shingles.alias("shingles")
        )
        neighbours = count_neighbours(
            candidate_sets,
            shingled,
            config.search.threshold,
            config.block,
            scratch,
            classes_only,
        )
        staged_neighbours = scratch.stage(neighbours)

        neighbour_counts = staged_neighbours.groupBy("set_id").agg(
            *aliased_columns(partners="sum(partners)")
        )
        similar_sets = neighbour_counts.join(
            assign_components(staged_neighbours, "root", "set_id"), "set_id"
        )
        set_stats = with_columns(
            distinct_sets.select("set_id", "keeper", "copies").join(
                similar_sets, "set_id", "left"
            ),
            n_links="copies - 1 + coalesce(partners, 0)",
            component="coalesce(component, set_id)",
        )
        matched_sets = scratch.stage(set_stats.filter("n_links > 0"))
        representatives = scratch.stage(
            matched_sets.groupBy("component").agg(
                *aliased_columns(keeper="min(keeper)", sets="count(*)")
            )
        )
        clusters = join_staged(
            matched_sets.drop("keeper"), representatives, "component", count="sets"
        )
        return (
            stage(doc_sets.select("doc_id", "key", "set_id")),
            stage(clusters.select("set_id", "copies", "n_links", "keeper")),
        )

"""From raw documents to training tokens: drop toxic, duplicate and contaminated documents, mix, and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last preserves the schema of ``docs``, including
extra columns. Texts are never truncated, null text is treated as empty, null ids and duplicate rows
are processed like any other rows, and empty input produces empty output.
"""

import argparse
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillguard.llm.decontamination import drop_contaminated
from tillguard.llm.jaccard import drop_near_duplicates
from tillguard.llm.mixing import mix_documents
from tillguard.llm.queries import fit_language_mixture, table, token_file_digest
from tillguard.llm.token_files import require_empty_folder
from tillguard.llm.toxicity import drop_toxic, fit_toxicity_to_labels
from tillguard.sources.scratch import (
    ScratchSpace,
    create_persistent_folder,
    transient_staging,
)

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a toxicity classifier trained on ``sf_dir``. No-op if there are no toxic labels."""
    model = fit_toxicity_to_labels(
        table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. No-op if the benchmark is empty."""
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the target language mix, preserving corpus size. No-op if no document has a ``lang``."""
    return mix_documents(docs, fit_language_mixture(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, location: str | None = None
) -> DataFrame:
    """Write the token files and return ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32`` for each row written.

    ``location`` defaults to a new persistent directory under ``spark.checkpoint.dir``. The path is logged.
    """
    location = location or create_persistent_folder(spark, "token-files").location
    log.info("writing token files to %s", location)
    return token_file_digest(docs, location)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_to_weights),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet for the next stage to read."""
    return _apply_stages(STAGES, spark, sf_dir)


def _apply_stages(
    stages: Sequence[Stage], spark: SparkSession, sf_dir: str
) -> DataFrame:
    scratch = ScratchSpace()
    docs = table(spark, sf_dir, "documents")
    for name, stage_fn in stages:
        with transient_staging():
            input_docs, docs = docs, scratch.stage(stage_fn(spark, docs, sf_dir))
        if log.isEnabledFor(logging.INFO):
            log.info("%s: %d rows in, %d out", name, input_docs.count(), docs.count())
        scratch.release(input_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline as a job, logging input and output row counts for each stage."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with the tables documents, labels and benchmark",
    )
    parser.add_argument(
        "--output", required=True, help="a new or empty folder for the token files"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    log.setLevel(logging.INFO)
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    output_dir = require_empty_folder(spark, args.output).location
    *preprocessing_stages, (name, write_fn) = STAGES
    _apply_stages(
        [*preprocessing_stages, (name, partial(write_fn, location=output_dir))],
        spark,
        args.data,
    )


if __name__ == "__main__":
    main()

"""Corpus operators with their default settings, run on a folder of tables named ``<table>.parquet``."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tillguard.functions.expressions import with_columns
from tillguard.llm import urls
from tillguard.llm.decontamination import find_contamination
from tillguard.llm.domains import fit_domain_classifier
from tillguard.llm.jaccard import cluster_near_duplicates
from tillguard.llm.languages import fit_language_model, identify_languages
from tillguard.llm.licenses import scan_licenses
from tillguard.llm.mixing import Mixture, fit_mixture, compute_sampling_rates
from tillguard.llm.token_files import read_token_files, write_token_files
from tillguard.llm.toxicity import fit_toxicity_to_labels, score_toxicity
from tillguard.llm.vector_search import top_inner_products
from tillguard.sources.folders import Folder
from tillguard.sources.scratch import create_scratch_folder
from tillguard.sources.tables import create_df

# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.175, "fr": 0.175, "es": 0.15}

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 2

SITE_RULES = [
    {"verdict": urls.ALLOW, "host": "com", "path": "/"},
    {"verdict": urls.BLOCK, "host": "example.com", "path": "/en/"},
    {"verdict": urls.ALLOW, "host": "www.example.com", "path": "/en/"},
    {"verdict": urls.BLOCK, "host": "net", "path": "/es/"},
    {"verdict": urls.BLOCK, "host": "net", "path": "/fr/"},
]

# URL patterns for gambling, adult, spam and advertising sites, and for pages without prose.
BLOCKED_PATTERNS = (
    "^casino^",
    "^poker^",
    "^free^bets^",
    "^adult^",
    "^porn^",
    "^xxx^",
    "^cheap^pills^",
    "^spam^",
    "||ads^",
    "||adserver^",
    "/wp-login.php^",
    "/cart/*^checkout^",
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(Folder(spark, f"{folder}/{name}.parquet").pattern)


def fit_language_mixture(documents: DataFrame) -> Mixture:
    """Fit sampling rates that match ``LANGUAGE_WEIGHTS``, using a classifier trained on the ``lang`` column."""
    return fit_mixture(
        documents, fit_domain_classifier(documents, "lang"), LANGUAGE_WEIGHTS
    )


def token_file_digest(
    documents: DataFrame, location: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files to a new folder, read them back, and return each document's offset, length and checksum."""
    spark = documents.sparkSession
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_files(documents, location, tokenizer_path, END_OF_DOCUMENT)
    return read_token_files(spark, location).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def mixing_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's sampling rate for the target language mixture."""
    documents = table(spark, folder, "documents")
    return compute_sampling_rates(documents, fit_language_mixture(documents))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with Jaccard similarity >= 0.8 on five-word shingles, and count their neighbours."""
    return cluster_near_duplicates(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of them from training."""
    documents = table(spark, folder, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_toxicity_to_labels(
        documents.filter(~held_out), table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 neighbours of every twentieth embedding by inner product, quantising values to steps of 1/64."""
    quantised = "transform(CAST(embedding AS array<double>), x -> if(abs(x) < double('inf'), floor(64 * x), NULL))"
    vectors = table(spark, folder, "embeddings").selectExpr(
        "vec_id", f"{quantised} AS embedding"
    )
    neighbours = top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
    return neighbours.withColumn("score", col("score").try_cast("long"))


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Check each document for benchmark contamination and report the overlapping spans."""
    overlaps = find_contamination(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )
    return with_columns(
        overlaps,
        spans="array_join(transform(spans, span -> concat(span.start, '-', span.end)), ',')",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, holding out one third of them from training."""
    documents = table(spark, folder, "documents")
    held_out = _in_fold(1, of=3)
    predictions = identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """List the licenses that each document mentions or quotes."""
    return scan_licenses(table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to the blocked patterns if no site rule matches."""
    sites = create_df(
        spark, dict.fromkeys(("host", "path", "verdict"), "string"), SITE_RULES
    )
    block_rules = [
        {"pattern": pattern, "verdict": urls.BLOCK} for pattern in BLOCKED_PATTERNS
    ]
    patterns = create_df(
        spark, dict.fromkeys(("pattern", "verdict"), "string"), block_rules
    )
    return urls.classify_urls(
        table(spark, folder, "pages"),
        urls.compile_site_rules(sites).union(urls.compile_pattern_rules(patterns)),
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token files in a scratch folder and return a digest for each document."""
    return token_file_digest(
        table(spark, folder, "documents"), create_scratch_folder(spark).location
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return a predicate for fold membership based on the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return expr(f"crc32(string(doc_id)) % {of} <=> {fold}")

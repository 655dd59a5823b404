"""Queries that run each corpus operator on a full table, reporting long texts as digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
)

from genestrata.llm import (
    decontamination,
    mixing,
    simhash,
    token_files,
    url_filter,
    vector_search,
    warc,
)
from genestrata.llm.clustering import Centroids, ClusteringConfig
from genestrata.llm.language import LanguageModel
from genestrata.llm.quality import QualityModel
from genestrata.llm.substring_dedup import maximal_repeats, remove_repeated_words
from genestrata.llm.suffix_array_dedup import remove_repeated_bytes, repeat_groups
from genestrata.llm.tables import read_table
from genestrata.llm.whitening import Whitening
from genestrata.operators.scratch import materialize, scratch_folder

SHINGLE_WORDS = 3
SIMHASH_RADIUS = 3
BENCHMARK_WINDOW_WORDS = 10
SOURCE_WEIGHT_CYCLE = (1, 2, 3)
MIX = mixing.MixConfig(share=1.0, max_epochs=3)
QUALITY_THRESHOLD = 0.5
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
CLUSTERING = ClusteringConfig(clusters=16, rounds=3, dimensions=64, scale=64, seed=1)

# URL filter rules as (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)

# Changing any of these settings invalidates stored results.
SETTINGS = (
    SHINGLE_WORDS,
    SIMHASH_RADIUS,
    BENCHMARK_WINDOW_WORDS,
    SOURCE_WEIGHT_CYCLE,
    MIX,
    QUALITY_THRESHOLD,
    TOKENIZER_FILE,
    END_ID,
)


def _fold_id(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold_id(3).eqNullSafe(1)


def _is_language_holdout() -> Column:
    return _fold_id(4).eqNullSafe(2)


def load_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    """Train a quality model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_table(spark, sf_dir, "labels")
    return QualityModel.fit(docs, labels.filter(~_is_quality_holdout()))


def token_report(
    docs: DataFrame, folder: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write ``docs`` as token files, read them back, and summarize each document.

    Without a ``folder`` the files are temporary and last until the application ends.
    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    folder = folder or scratch_folder(docs.sparkSession, "tokens")
    manifest = token_files.write_token_files(docs, folder, tokenizer_path, END_ID)
    return token_files.read_token_files(manifest, packed=True).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def substring_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 13-word sequences that occur in an earlier document, and summarize what remains."""
    deduplicated = remove_repeated_words(
        read_table(spark, sf_dir, "documents"), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def repeated_word_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each maximal repeat of at least 13 words, with its count and first document."""
    return maximal_repeats(read_table(spark, sf_dir, "documents"), min_words=13)


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its near-duplicate group."""
    docs = read_table(spark, sf_dir, "documents")
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, SIMHASH_RADIUS)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.mix_sources(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX
    )


def source_mix_schedule(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the training schedule for ``source_mix``: the document and words in each slot."""
    docs = read_table(spark, sf_dir, "documents")
    return mixing.build_mix_schedule(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE), MIX
    )


def warc_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages to WARC archives, make them seekable, and read each record back via the index."""
    pages = read_table(spark, sf_dir, "pages")
    archives = warc.write_archives(
        pages, scratch_folder(spark, "archives"), min_revisit_bytes=0
    )
    seekable_archives = warc.normalize_archives(
        archives, scratch_folder(spark, "seekable")
    )
    return warc.read_records(warc.read_index(seekable_archives)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def suffix_array_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and summarize what remains.

    ``n_repeated`` counts a document's bytes in repeated 200-byte substrings, a threshold low
    enough to catch a 50-word passage.
    """
    docs = read_table(spark, sf_dir, "documents")
    return remove_repeated_bytes(docs, min_bytes=400, report_bytes=200).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "n_repeated",
    )


def repeated_byte_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all occurrences of each maximal repeat of at least 400 bytes."""
    return repeat_groups(read_table(spark, sf_dir, "documents"), min_bytes=400)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's offset in the token files and a checksum of its token ids."""
    return token_report(read_table(spark, sf_dir, "documents"))


def nearest_neighbors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbors by inner product for each vector whose id is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return vector_search.nearest_neighbors(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether its label was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    return (
        load_quality_model(spark, docs, sf_dir)
        .scores(docs)
        .select(
            "doc_id",
            _is_quality_holdout().alias("held_out"),
            "score",
            (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        )
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words in 10-gram benchmark overlaps, and report the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.measure_contamination(
        docs, benchmark, BENCHMARK_WINDOW_WORDS
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def benchmark_near_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find benchmark 10-grams in the documents, allowing each word to shift by one position."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_benchmark_matches(
        docs, benchmark, BENCHMARK_WINDOW_WORDS, slop=1
    )


def language_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out of training."""
    docs = read_table(spark, sf_dir, "documents")
    predictions = LanguageModel.fit(docs.filter(~_is_language_holdout())).identify(docs)
    return predictions.select(
        "doc_id",
        _is_language_holdout().alias("held_out"),
        "lang_pred",
        "score",
        "entropy",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the rules matching its URL or an alias."""
    rules = url_filter.create_rules_table(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, sf_dir, "pages"), rules)


def whitened_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's first four whitened components.

    Deviations that overflow 64 bits are null.
    """
    vectors = read_table(spark, sf_dir, "embeddings")
    model = Whitening.fit(vectors, components=4, scale=256, offset=0)
    coordinates = posexplode("whitened").alias("place", "whitened")
    return (
        model.transform(vectors)
        .select("vec_id", "deviation", coordinates)
        .select(
            "vec_id",
            (col("place") + 1).alias("component"),
            lit(model.count).cast("long").alias("n"),
            col("deviation").try_cast("long"),
            "whitened",
            get(lit(model.explained).cast("array<double>"), "place").alias("explained"),
            lit(model.identity_error).alias("identity_error"),
        )
    )


def centroid_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters.

    Distances and inertias that overflow 64 bits are null.
    """
    vectors = read_table(spark, sf_dir, "embeddings")
    centroids = Centroids.fit(vectors, CLUSTERING)
    assignments = materialize(centroids.assign(vectors))
    digest = sha2(array_join(col("centroid").cast("array<string>"), ","), 256)
    clusters = centroids.describe(assignments).withColumn("centroid_sha256", digest)
    return assignments.join(broadcast(clusters), "cluster").select(
        "vec_id",
        "cluster",
        *(
            col(name).try_cast("long")
            for name in ("distance", "cluster_inertia", "inertia")
        ),
        "centroid_sha256",
    )

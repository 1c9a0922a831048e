"""Queries that run each corpus operator with production settings on exported tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from siltgate.llm import (
    columns,
    decontamination,
    jaccard_join,
    katz,
    language,
    license_scan,
    line_dedup,
    packing,
    quality,
    secret_scan,
    substring_dedup,
    tokens,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses in each document and report the similarity of the best match."""
    return license_scan.detect_licenses(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with leak count, max similarity and locations."""
    benchmark = decontamination.prepare_benchmark(
        read_table(spark, data_dir, "benchmark")
    )
    return decontamination.find_leaks(
        read_table(spark, data_dir, "documents"), benchmark
    ).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_leaks"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        "leaks",
    )


def duplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in passages seen in earlier documents, and hash the rest."""
    deduplicated = substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), window=50
    )
    n_removed = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return deduplicated.withColumn("kept", columns.words(columns.text())).select(
        "doc_id",
        (size("kept") + n_removed).alias("n_words"),
        n_removed.alias("n_removed"),
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
        "spans",
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's match count per secret pattern, a digest of matches, and all spans."""
    kinds = [pattern.kind for pattern in secret_scan.SECRET_PATTERNS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(serialize_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's placement in a 1024-token sequence, along with its checksum."""
    pieces = tokens.tokenize_documents(
        docs, tokens.default_tokenizer_path(), capacity=1024, end_id=2
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), 1024
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the packing plan for all documents."""
    return packing_plan(read_table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates of earlier lines from each document."""
    deduplicated = line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.withColumn("n_removed", size("removed_lines").cast("long"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages, holding out 25% of documents to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    held_out = columns.in_fold(4, 2)
    prediction = language.predict_language(
        spark, language.fit_language_model(docs.filter(~held_out))
    )
    classified_docs = docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return classified_docs.select("doc_id", "held_out", "found.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.85."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_join.near_duplicates(docs, shingle_words=4, threshold=0.85)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the fixed thresholds and the rules learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    rules = quality.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    results = quality.evaluate_quality(docs, rules)
    return results.select(
        "doc_id", *quality.COUNT_COLUMNS, "base_failed", "kept", "rejected_by"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log probability and perplexity with a model fit on 6/7 of the data."""
    docs = read_table(spark, data_dir, "documents")
    _, scores = katz.fit_and_score(docs, held_out=columns.in_fold(7, 2), order=2)
    return scores.withColumn("perplexity", F.pow(10.0, -col("score") / col("n_tokens")))

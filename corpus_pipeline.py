"""Five-stage pipeline that turns raw documents into a sequence packing plan for training.

Each stage consumes the output of the previous one. Results are materialized in the shared
folder, so losing an executor never triggers recomputation of an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from siltgate.llm import decontamination, jaccard_join, language, line_dedup
from siltgate.llm.queries import packing_plan, read_table
from siltgate.llm.storage import store


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language classifier on the labeled rows and drop texts with a low language score.

    Null texts and texts without letters are dropped. If no row is labeled, all other rows are kept.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate similar lines and drop documents that lose all their words as a result.

    Recomputes ``n_chars``. Null texts, blank texts and duplicate rows are kept.
    """
    return line_dedup.drop_duplicate_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster and deduplicate identical rows.

    Texts without words never match as near duplicates and are kept.
    """
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table and keep all other rows.

    A 13-gram overlap counts as a match, since line deduplication may have removed part of the item.
    """
    benchmark = decontamination.prepare_benchmark(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, benchmark)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every row's tokens into 1024-token sequences. A null text yields only the EOS token."""
    return packing_plan(docs)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packing plan."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

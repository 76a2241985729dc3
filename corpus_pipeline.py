"""Raw documents to packed training sequences: language ID, deduplication, redaction, mixing and packing.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length

from tablecast.llm.frames import temp_column_name
from tablecast.llm.language import LanguageModel
from tablecast.llm.mixing import mix_sources, repeat_documents
from tablecast.llm.near_duplicates import drop_near_duplicates
from tablecast.llm.packing import pack_examples
from tablecast.llm.queries import (
    MAX_GAP,
    describe_pieces,
    rotating_weights,
    tokenizer_file,
)
from tablecast.llm.secret_scan import BlobLedger
from tablecast.runtime import materialize_lookup, scratch_tables, new_temp_dir

MIN_LANGUAGE_SCORE = 0.5


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least :data:`MIN_LANGUAGE_SCORE` for one of the corpus languages.

    Documents whose text is null or has no letters are dropped. Without any language labels, all others are kept.
    """
    model = LanguageModel.fit(docs)
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return _apply_row_filter(
        docs,
        ["text"],
        lambda df: model.identify(df).filter(col("score") >= MIN_LANGUAGE_SCORE),
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% overlap of five-word shingles), keeping the smallest ID in each cluster."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars``. No rows are dropped."""
    redacted_df = BlobLedger(spark, new_temp_dir(spark, "ledger")).redact(docs)
    return redacted_df.withColumn(
        "n_chars", coalesce(length("text").cast("long"), "n_chars")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to source weights cycling through 5, 2, 1. A document appears up to three times and keeps its ID."""
    required_cols = ["doc_id", "text", "source"]
    return _apply_row_filter(
        docs,
        required_cols,
        lambda df: repeat_documents(mix_sources(df, rotating_weights)),
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows into 1,024-token sequences; ``example_id`` distinguishes copies of a document."""
    return describe_pieces(pack_examples(docs, tokenizer_file(), max_gap=MAX_GAP))


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("secret_scan", redact_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each intermediate result to shared storage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_tables(spark) as materialize:
        for stage in upstream_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_lookup(final_stage(spark, docs, sf_dir))


def _apply_row_filter(
    docs: DataFrame,
    required_cols: list[str],
    row_filter: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``row_filter``, temporarily renaming columns outside ``required_cols`` so it cannot overwrite them."""
    aliases = {
        name: name if name in required_cols else temp_column_name()
        for name in docs.columns
    }
    return (
        row_filter(docs.toDF(*aliases.values()))
        .select(*aliases.values())
        .toDF(*aliases)
    )

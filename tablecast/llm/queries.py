"""Named queries that apply each corpus operator to a whole table and return per-row results."""

import os
from collections.abc import Sequence
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from tablecast.llm.extraction import MainTextModel
from tablecast.llm.language import LanguageModel
from tablecast.llm.mixing import Source, mix_sources
from tablecast.llm.near_duplicates import find_near_duplicates
from tablecast.llm.packing import pack_examples
from tablecast.llm.quality import QualityModel
from tablecast.llm.repeated_spans import remove_repeated_spans
from tablecast.llm.repetition import apply_repetition_rules
from tablecast.llm.secret_scan import BASE_RULES, BlobLedger
from tablecast.llm.similar_vectors import find_similar_vectors
from tablecast.llm.sketches import SimilarityConfig
from tablecast.runtime import new_temp_dir

TOKENIZER_NAME = "byte_bpe_50k.json"
MAX_GAP = 8
SOURCE_WEIGHTS = (5, 2, 1)
MIN_QUALITY = 0.7


def tokenizer_file() -> str:
    """Return the path to the byte-level tokenizer, using the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_NAME)


def rotating_weights(sources: Sequence[Source]) -> list[int]:
    """Return one weight per source, cycling through :data:`SOURCE_WEIGHTS`."""
    return list(islice(cycle(SOURCE_WEIGHTS), len(sources)))


def repetition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition metrics, and whether it passes the repetition rules."""
    return apply_repetition_rules(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and token id checksum."""
    pieces = pack_examples(
        _read_table(spark, data_dir, "documents"), tokenizer_file(), max_gap=MAX_GAP
    )
    return describe_pieces(pieces).drop("token_ids")


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Select the report columns for packed pieces, including a CRC-32 of their token ids."""
    derived_cols = crc32("token_ids").alias("ids_crc32"), col("example_tokens").alias(
        "doc_tokens"
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        *derived_cols,
        "sequence_id",
        "offset",
        "example_id",
        "token_ids",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text and return it with its length."""
    pages = _read_table(spark, data_dir, "pages")
    extracted = MainTextModel.fit(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label matches (cosine >= 0.98), its cluster and whether it is the representative."""
    return find_similar_vectors(
        _read_table(spark, data_dir, "embeddings"), min_cosine=0.98, within="label"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents at 80% Jaccard similarity of word bigrams and flag each cluster's representative."""
    return find_near_duplicates(
        _read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=2, percent=80),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets using a new ledger.

    Returns each document's matches as ``kind:start:end``, plus per-kind counts and a hash of the base rule matches.
    """

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(
                secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    base_kinds = [rule.kind for rule in BASE_RULES]
    ledger = BlobLedger(spark, new_temp_dir(spark, "ledger"))
    return ledger.find_secrets(
        _read_table(spark, data_dir, "documents"), ["doc_id"], whole_matches=True
    ).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def repeated_span_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by repeated 400-byte substrings, with a hash of the rest."""
    return remove_repeated_spans(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% holdout set."""
    docs = _read_table(spark, data_dir, "documents").withColumn(
        "held_out", _is_held_out()
    )
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return model.identify(docs).select("doc_id", "held_out", "lang_pred", "score")


def quality_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the 25% holdout set."""
    docs = _read_table(spark, data_dir, "documents")
    scored = QualityModel.fit(
        docs, _read_table(spark, data_dir, "labels").filter(~_is_held_out())
    ).score(docs)
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    mixed = mix_sources(_read_table(spark, data_dir, "documents"), rotating_weights)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Return whether ``doc_id`` is in the deterministic 25% holdout set. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)

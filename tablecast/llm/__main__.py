"""Command-line interface for the corpus operators: ``python -m tablecast.llm <job> --help``."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tablecast.errors import InputError
from tablecast.llm.extraction import MainTextModel
from tablecast.llm.language import LanguageModel
from tablecast.llm.mixing import mix_sources, repeat_documents
from tablecast.llm.near_duplicates import drop_near_duplicates
from tablecast.llm.packing import SequenceLimits, assemble_sequences, pack_examples
from tablecast.llm.quality import QualityModel
from tablecast.llm.repeated_spans import remove_repeated_spans
from tablecast.llm.repetition import apply_repetition_rules
from tablecast.llm.secret_scan import BlobLedger
from tablecast.llm.similar_vectors import find_similar_vectors
from tablecast.runtime import build_session

Options = argparse.Namespace
Job = Callable[[DataFrame, Options], DataFrame]

OPTIONS = {
    "input": {"required": True, "help": "input table, Parquet"},
    "output": {"required": True, "help": "new folder for the result"},
    "labels": {"required": True, "help": "Parquet table of doc_id and quality"},
    "ledger": {
        "required": True,
        "help": "folder that remembers scanned content between runs",
    },
    "within": {"help": "column in which compared vectors must agree"},
    "weights": {
        "type": json.loads,
        "required": True,
        "help": "JSON object of sources and their weights",
    },
    "tokenizer": {"required": True, "help": "JSON file of the tokenizers library"},
    "limits": {
        "type": int,
        "nargs": 3,
        "default": (),
        "metavar": ("TOKENS", "SEGMENTS", "LOSS_TOKENS"),
    },
    "prompt": {"help": "column whose tokens precede the text and bear no loss"},
    "max-gap": {"type": int, "help": "cut examples to fill gaps longer than this"},
}


def extract_text(pages: DataFrame, options: Options) -> DataFrame:
    """Extract the main text of each page and drop its HTML."""
    return MainTextModel.fit(pages).extract(pages).drop("html")


def identify_languages(docs: DataFrame, options: Options) -> DataFrame:
    """Train on the documents with a language label and predict the language of every document."""
    return LanguageModel.fit(docs).identify(docs)


def measure_repetition(docs: DataFrame, options: Options) -> DataFrame:
    """Add repetition metrics and flag whether each document passes the repetition filters."""
    return apply_repetition_rules(docs)


def score_quality(docs: DataFrame, options: Options) -> DataFrame:
    """Train a quality model on the labeled documents and score every document."""
    return QualityModel.fit(docs, docs.sparkSession.read.parquet(options.labels)).score(
        docs
    )


def deduplicate(docs: DataFrame, options: Options) -> DataFrame:
    """Keep one document per cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def group_vectors(vectors: DataFrame, options: Options) -> DataFrame:
    """Cluster near-duplicate embeddings and select a representative for each cluster."""
    return find_similar_vectors(vectors, within=options.within)


def remove_repeats(docs: DataFrame, options: Options) -> DataFrame:
    """Add a copy of each text with long spans that are duplicated in the corpus removed."""
    return remove_repeated_spans(docs)


def redact(docs: DataFrame, options: Options) -> DataFrame:
    """Replace secrets with a placeholder, scanning only content not yet recorded in the ledger."""
    return BlobLedger(docs.sparkSession, options.ledger).redact(docs)


def mix(docs: DataFrame, options: Options) -> DataFrame:
    """Upsample and downsample documents to match the given source weights."""
    return repeat_documents(mix_sources(docs, options.weights))


def pack(docs: DataFrame, options: Options) -> DataFrame:
    """Tokenize the documents and pack them into training sequences."""
    limits = SequenceLimits(*options.limits)
    segments_df = pack_examples(
        docs, options.tokenizer, limits, prompt=options.prompt, max_gap=options.max_gap
    )
    return assemble_sequences(segments_df, limits.tokens)


JOBS: dict[Job, Sequence[str]] = {
    extract_text: (),
    identify_languages: (),
    measure_repetition: (),
    score_quality: ("labels",),
    deduplicate: (),
    group_vectors: ("within",),
    remove_repeats: (),
    redact: ("ledger",),
    mix: ("weights",),
    pack: ("tokenizer", "limits", "prompt", "max-gap"),
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tablecast.llm", description="Apply one operator to a Parquet table."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, job_options in JOBS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(run=job)
        for option in ("input", "output", *job_options):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    options = parser.parse_args(argv)
    try:
        options.run(build_session().read.parquet(options.input), options).write.parquet(
            options.output
        )
    except InputError as error:
        raise SystemExit(f"tablecast: {error}") from error


if __name__ == "__main__":
    main()

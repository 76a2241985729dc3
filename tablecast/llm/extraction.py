"""Extracts the main text of web pages with a conditional random field over their leaf blocks."""

from dataclasses import dataclass
from itertools import compress, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit, octet_length, xxhash64

from tablecast.functions.sqltext import quoted
from tablecast.llm.chain_crf import ChainCrf, Position
from tablecast.llm.frames import (
    Columns,
    bounded_sample,
    column,
    text_or_empty,
    with_computed_columns,
)
from tablecast.llm.html_blocks import Element, Page
from tablecast.llm.page_layouts import generate_synthetic_pages
from tablecast.runtime import SEED

MAX_TRAINING_PAGES = 300
MAX_TRAINING_BYTES = 8 << 20
SYNTHETIC_PAGE_COUNT = 600
_NUM_TRANSITION_TYPES = 3


@dataclass(frozen=True)
class MainTextModel:
    field: ChainCrf

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        html_col: str = "html",
        label_col: str | None = None,
        max_pages: int = MAX_TRAINING_PAGES,
        max_bytes: int = MAX_TRAINING_BYTES,
        num_synthetic_pages: int = SYNTHETIC_PAGE_COUNT,
    ) -> "MainTextModel":
        """Train on a seeded sample of distinct pages, limited to ``max_pages`` and a total of ``max_bytes``.

        ``label_col`` holds each page's main text, one block per line. If it is omitted, labels are inferred from the
        markup: non-boilerplate blocks inside an ``article`` element are main text. Unlabelled pages are skipped.
        ``num_synthetic_pages`` generated pages are added to cover layouts that may be missing from the sample.
        """
        label = (
            column(label_col).cast("string") if label_col else lit(None).cast("string")
        )
        labelled = pages.select(
            text_or_empty(html_col).alias("html"), label.alias("text")
        )
        labelled = labelled.filter(
            "text IS NOT NULL" if label_col else "html RLIKE '(?i)<article'"
        )
        labelled = labelled.withColumn("draw", xxhash64(lit(SEED), "html", "text"))
        size = octet_length(concat_ws("", "html", "text"))
        sample = bounded_sample(
            labelled, col("draw"), size, max_pages, max_bytes
        ).collect()
        sample.sort(key=lambda row: row.draw)
        examples = [
            *((row.html, row.text) for row in sample),
            *generate_synthetic_pages(num_synthetic_pages),
        ]
        return cls(
            ChainCrf.fit(
                [
                    _build_labelled_chain(Page(markup), text)
                    for markup, text in examples
                ],
                _NUM_TRANSITION_TYPES,
            )
        )

    def extract(
        self, pages: DataFrame, html_col: str = "html", output_col: str = "text"
    ) -> DataFrame:
        """Add each full page's main text as ``output_col``, one block per line in document order, without a shuffle.

        Null, empty and boilerplate-only pages produce an empty string. Duplicate rows are processed independently.
        """

        def extract_batch(strings: pa.Array) -> Columns:
            return {
                output_col: [self.main_text(markup) for markup in strings.to_pylist()]
            }

        return with_computed_columns(
            pages,
            extract_batch,
            f"{quoted(output_col)} string",
            text_or_empty(html_col),
        )

    def main_text(self, html: str) -> str:
        page = Page(html)
        return "\n".join(
            block.text
            for block in compress(page.blocks, self.field.decode(_build_chain(page)))
        )


def _build_chain(page: Page) -> list[Position]:
    transitions = (
        _get_transition_type(prev.element, curr.element)
        for prev, curr in pairwise(page.blocks[:1] + page.blocks)
    )
    return list(zip(page.features(), transitions, strict=True))


def _get_transition_type(prev: Element, curr: Element) -> int:
    """Return 2 when entering or leaving boilerplate, otherwise 0 for siblings and 1 for non-siblings."""
    if ("furniture" in prev.context) != ("furniture" in curr.context):
        return 2
    return int(prev.parent is not curr.parent)


def _build_labelled_chain(
    page: Page, main_text: str | None
) -> list[tuple[Position, bool]]:
    if main_text is None:
        labels = [
            block.element.context & {"under:article", "furniture"} == {"under:article"}
            for block in page.blocks
        ]
    else:
        main_text_lines = {" ".join(line.split()) for line in main_text.split("\n")}
        labels = [block.text in main_text_lines for block in page.blocks]
    return list(zip(_build_chain(page), labels, strict=True))

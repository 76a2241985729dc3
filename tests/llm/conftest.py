from collections.abc import Callable, Sequence

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame


@pytest.fixture(scope="session")
def documents(frame) -> Callable[..., DataFrame]:
    """Return a factory that builds a three-partition documents DataFrame from texts. IDs count from 0 by default."""

    def build_documents(
        texts: Sequence[str | None], ids: Sequence[int | None] | None = None
    ) -> DataFrame:
        return frame(
            "doc_id long, text string",
            zip(ids or range(len(texts)), texts, strict=True),
        ).repartition(3)

    return build_documents


@pytest.fixture(scope="session")
def corpus(medium_dir) -> list[dict]:
    return (
        pq.read_table(f"{medium_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )

import numpy as np
import pyarrow.parquet as pq
import pytest

from tablecast.llm.attention import AttentionPooling, init_parameters
from tablecast.llm.quality import PASSAGE_WORDS, QualityModel
from tablecast.llm.queries import quality_predictions
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_labels_of_held_out_documents(spark, large_dir):
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{large_dir}/labels.parquet").to_pylist()
    }
    rows = [
        row
        for row in collect_sorted(quality_predictions(spark, large_dir))
        if row["held_out"] and row["doc_id"] in labels
    ]
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in rows
                    if labels[row["doc_id"]] == label
                ]
            )
            > 0.95
        )
    assert all(row["predicted"] == (row["score"] >= 0.7) for row in rows)


def test_attention_peaks_on_corrupted_passage_at_any_position(frame, documents):
    def make_text(doc_id: int) -> str:
        passages = [
            generate_text(10 * doc_id + position, PASSAGE_WORDS)
            for position in range(9)
        ]
        if doc_id % 2:
            # Deliberately corrupt one passage.
            passages[doc_id % 9] = passages[doc_id % 9].replace("w", "$$")
        return " ".join(passages)

    docs_df = documents([make_text(doc_id) for doc_id in range(300)])
    model = QualityModel.fit(
        docs_df,
        frame(LABEL_SCHEMA, [(doc_id, 1 - doc_id % 2) for doc_id in range(240)]),
    )
    for row in collect_sorted(model.score(docs_df))[240:]:
        assert round(row["score"]) == 1 - row["doc_id"] % 2
        assert (
            row["doc_id"] % 2 == 0 or np.argmax(row["attention"]) == row["doc_id"] % 9
        )


def test_fit_on_edge_cases_is_independent_of_partitioning(frame, documents):
    docs_df = with_clashing_columns(
        documents(
            [*EDGE_CASE_TEXTS, "one", "no key"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
        ),
        "score",
    )
    label_rows = [
        (0, 0),
        (1, 0),
        (3, 1),
        (3, 0),
        (4, None),
        (7, 0),
        (8, 1),
        (8, 1),
        (9, 7),
        (None, 1),
        (99, 1),
    ]
    labels_df = frame(LABEL_SCHEMA, label_rows)
    scores, repartitioned_scores = (
        {
            row["doc_id"]: row["score"]
            for row in collect_sorted(
                QualityModel.fit(train_df, labels_df).score(docs_df)
            )
        }
        for train_df in (docs_df, docs_df.repartition(7))
    )
    assert scores == repartitioned_scores and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert (
        scores[0] == pytest.approx(scores[1])
        and scores[0] < 0.1 < scores[3] < 0.9 < scores[8]
    )


def test_scores_default_to_one_half_without_labels(frame, documents):
    model = QualityModel.fit(documents([]), frame(LABEL_SCHEMA, []))
    assert [row.score for row in model.score(documents(["words", None])).collect()] == [
        0.5,
        0.5,
    ]
    assert model.score(documents([])).collect() == []


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    parameters = {
        name: rng.normal(0, 0.4, values.shape)
        for name, values in init_parameters(5).items()
    }
    instances = rng.normal(size=(9, 5))
    offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(name: str, delta: np.ndarray) -> float:
        scores = AttentionPooling(
            parameters | {name: parameters[name] + delta}, instances, offsets
        ).scores
        return -np.log(np.where(labels, scores, 1 - scores)).mean()

    for name, grad in (
        AttentionPooling(parameters, instances, offsets).gradient(labels).items()
    ):
        delta = rng.normal(0, 1e-6, grad.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx((grad * delta).sum(), rel=1e-5)

import random

import numpy as np
import pandas as pd
import pytest

from tablecast.errors import InputError
from tablecast.llm.mixing import allocate_capped_shares, mix_sources, repeat_documents
from tablecast.llm.queries import rotating_weights, source_mix
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, with_clashing_columns

SCHEMA = "doc_id long, text string, source string"


def assert_near_targets(mixed: pd.DataFrame) -> None:
    for _, group in mixed.groupby("source", dropna=False):
        assert set(group.source_size) == {group["size"].sum()}
        assert (
            abs(group["size"] @ group.copies - group.target.iloc[0])
            <= group["size"].max() / 2 + 1e-6
        )
    assert mixed.copies.between(0, 3).all()


def test_source_mix_matches_weighted_targets(run, large_dir):
    mixed = run(source_mix, large_dir)
    assert_near_targets(mixed)
    targets = mixed.groupby("source").target.first().sort_index()
    weights = np.resize([5, 2, 1], len(targets))
    assert targets.to_numpy() == pytest.approx(
        mixed["size"].sum() * weights / weights.sum()
    )
    assert mixed.taken.equals(mixed["size"] * mixed.copies)


def test_redistributes_excess_over_cap():
    assert allocate_capped_shares(
        100, np.array([5.0, 2, 1, 2]), np.array([6, 40, 300, 0])
    ).tolist() == [6, 40, 54, 0]


def test_handles_skewed_sources_and_edge_cases_regardless_of_partitioning(
    frame, as_on_a_cluster
):
    rng = random.Random(0)
    rows = [("w " * rng.randint(1, 40), "hot") for _ in range(9000)] + [
        ("a b c", "Z"),
        ("", "é"),
        (None, "é"),
    ]
    rows += [(text, None) for text in EDGE_CASE_TEXTS]
    docs = with_clashing_columns(
        frame(SCHEMA, [(i or None, *row) for i, row in enumerate(rows)]),
        "copies",
        "plan",
    )
    mixed, repartitioned = (
        collect_sorted(mix_sources(df, rotating_weights).drop("text"))
        for df in (docs, docs.repartition(5))
    )
    assert mixed == repartitioned
    mixed = pd.DataFrame(mixed)
    assert_near_targets(mixed)
    remaining_budget = mixed["size"].sum() - 9
    targets = mixed.groupby("source", dropna=False).target.first()
    assert targets.tolist() == pytest.approx(
        [9, remaining_budget * 2 / 7, 0, remaining_budget * 5 / 7]
    )


def test_meets_targets_for_many_sources_of_varying_size(frame):
    rng = random.Random(2)
    rows = [
        (i, "w " * int(3000 ** rng.random()), f"host{i % 3000}") for i in range(5000)
    ]
    assert_near_targets(
        mix_sources(frame(SCHEMA, rows), rotating_weights)
        .drop("text")
        .toArrow()
        .to_pandas()
    )


def test_target_mean_applies_exponential_tilting_to_sampling_rates(frame):
    rng = random.Random(1)
    rows = [
        (i, "w " * rng.randint(1, 20), "abc"[i % 3], rng.random()) for i in range(3000)
    ]
    docs = frame(f"{SCHEMA}, grade double", rows)
    mixed = (
        mix_sources(docs, {"a": 2, "b": 1}, means={"grade": 0.62}).toArrow().to_pandas()
    )
    assert_near_targets(mixed)
    assert np.average(mixed.grade, weights=mixed["size"] * mixed.rate) == pytest.approx(
        0.62, abs=1e-6
    )
    assert np.average(
        mixed.grade, weights=mixed["size"] * mixed.copies
    ) == pytest.approx(0.62, abs=0.01)
    assert mixed.rate.max() == 3 and mixed[mixed.source == "c"].copies.max() == 0
    uncapped = mixed[(mixed.rate < 3) & (mixed.source != "c")]
    coefficients = [
        np.polyfit(group.grade, np.log(group.rate), 2)[:2]
        for _, group in uncapped.groupby("source")
    ]
    assert coefficients[0] == pytest.approx([0, coefficients[1][1]], abs=1e-6)


def test_rejects_infeasible_constraints(frame):
    docs = frame(
        f"{SCHEMA}, grade double", [(1, "a b", "s", 0.1), (2, "c d", "s", None)]
    )
    with pytest.raises(InputError, match="No rates"):
        mix_sources(docs, {"s": 1}, means={"grade": 0.5})
    with pytest.raises(InputError, match="not negative"):
        mix_sources(docs, {"s": -1})


def test_explodes_copies_and_rounds_duplicate_rows_consistently(frame):
    docs = frame(
        SCHEMA, [(1, "a b", "rare"), (1, "a b", "rare"), (2, "c d e f", "dropped")]
    )
    repeated = repeat_documents(mix_sources(docs, {"rare": 1}))
    assert sorted((row.doc_id, row.copy) for row in repeated.collect()) == [
        (1, 1),
        (1, 1),
        (1, 2),
        (1, 2),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(frame, rows):
    mixed = mix_sources(frame(SCHEMA, rows), rotating_weights)
    assert [(row.target, row.copies) for row in mixed.collect()] == [(0, 0)] * len(rows)

import math
import re
from collections import Counter

import numpy as np
import pytest

from tablecast.errors import InputError
from tablecast.llm.language import CharacterNgrams, LanguageModel
from tablecast.llm.queries import language_predictions
from tests.llm.support import EDGE_CASE_TEXTS, collect_sorted, with_clashing_columns

SCHEMA = "text string, lang string"


def extract_ngrams(text: str) -> list[str]:
    normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
    return [
        normalized[i : i + n]
        for n in (1, 2, 3, 4)
        for i in range(len(normalized) - n + 1)
    ]


def test_predicts_language_of_held_out_documents(spark, medium_dir, corpus):
    rows = collect_sorted(language_predictions(spark, medium_dir))
    is_correct = [
        row["lang_pred"] == doc["lang"]
        for row, doc in zip(rows, corpus, strict=True)
        if row["held_out"]
    ]
    assert 200 < len(is_correct) < 300 and np.mean(is_correct) > 0.98
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_scores_match_naive_bayes_on_unhashed_ngrams(frame, documents, as_on_a_cluster):
    train_rows = [("the cat", "en"), ("The hat, 2!", "en"), ("der Hut ß", "de")]
    ignored_rows = [("nobody knows", None), (None, "xx"), ("123", "xx"), ("", "de")]
    model = LanguageModel.fit(
        frame(SCHEMA, train_rows + ignored_rows), ngrams=CharacterNgrams(bits=22)
    )
    texts = ["hut", "a", "that hat"]
    for text, row in zip(
        texts, collect_sorted(model.identify(documents(texts))), strict=True
    ):
        class_scores = {}
        for language in ("de", "en"):
            samples = [sample for sample, label in train_rows if label == language]
            counts = Counter(
                ngram for sample in samples for ngram in extract_ngrams(sample)
            )
            likelihoods = [
                (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**22)
                for ngram in extract_ngrams(text)
            ]
            class_scores[language] = len(samples) * math.exp(
                sum(map(math.log, likelihoods)) / 4
            )
        assert row["lang_pred"] == max(class_scores, key=class_scores.get)
        assert row["score"] == pytest.approx(
            max(class_scores.values()) / sum(class_scores.values()), rel=1e-4
        )


def test_handles_edge_case_texts_and_ties(frame, documents):
    model = LanguageModel.fit(frame(SCHEMA, [("same", "zz"), ("same", "aa")]))
    rows = collect_sorted(
        model.identify(
            with_clashing_columns(documents(["12 ½ 😀", *EDGE_CASE_TEXTS]), "score")
        )
    )
    assert [(row["lang_pred"], row["score"]) for row in rows] == [("und", 0)] * 4 + [
        ("aa", 0.5)
    ] * (len(rows) - 4)


def test_handles_empty_training_and_prediction_inputs(frame, documents):
    empty_model = LanguageModel.fit(frame(SCHEMA, []))
    assert [
        row.lang_pred for row in empty_model.identify(documents(["words"])).collect()
    ] == ["und"]
    assert (
        LanguageModel.fit(frame(SCHEMA, [("word", "en")]))
        .identify(documents([]))
        .collect()
        == []
    )


def test_rejects_model_too_large_to_broadcast(frame):
    with pytest.raises(InputError, match="more than 256 values"):
        LanguageModel.fit(frame(SCHEMA, [("word", str(i)) for i in range(300)]))

"""Tests for saving and loading models. All texts, including toxic examples, are synthetic."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from readloom.llm.deobfuscation import fit_character_model
from readloom.llm.language_id import LanguageModel, fit_language_model
from readloom.llm.model_files import load_arrays, save_arrays
from readloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.corpus import create_documents_df, make_edge_case_rows, generate_text
from tests.support import create_df, collect_sorted_rows

pytestmark = pytest.mark.side_by_side

UNSEEN_ROWS = [
    (1, f"{generate_text(1, 20, 'bb')} 1d10t"),
    (2, generate_text(2, 20)),
    *make_edge_case_rows()[:5],
]


def test_multi_block_arrays_round_trip_and_overwrite_raises(spark, tmp_path):
    noise = np.random.default_rng(1).random((3, 100_000))
    path = tmp_path / "model"
    save_arrays(spark, path, noise=noise, names=["é ", ""])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        save_arrays(spark, path, noise=[0])
    loaded_arrays = load_arrays(spark, path)
    assert np.array_equal(loaded_arrays["noise"], noise) and loaded_arrays[
        "names"
    ].tolist() == ["é ", ""]


@pytest.mark.parametrize("n_rows", [0, 40])
def test_language_model_round_trip_preserves_predictions(spark, tmp_path, n_rows):
    rows = [
        (n, generate_text(n, 30, lang), lang)
        for n in range(n_rows)
        for lang in ("aa", "bb")
    ]
    fitted_model = fit_language_model(create_documents_df(spark, rows))
    fitted_model.save(spark, tmp_path / "model")
    loaded_model = LanguageModel.load(spark, tmp_path / "model")
    prediction_cols = [model.identify("text") for model in (fitted_model, loaded_model)]
    actual = collect_sorted_rows(
        create_documents_df(spark, UNSEEN_ROWS).select("doc_id", *prediction_cols)
    )
    assert all(before == after for _, before, after in actual)
    assert actual[0][2].lang_pred == ("bb" if n_rows else "und")


@pytest.mark.parametrize("n_rows", [0, 100])
def test_toxicity_model_round_trip_preserves_scores(spark, tmp_path, n_rows):
    labels = [(n, int(n % 4 == 0)) for n in range(n_rows)]
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 30) + " idiot" * toxic) for n, toxic in labels]
    )
    labels_df = create_df(spark, "doc_id BIGINT, toxic INT", labels)
    fitted_model = fit_toxicity_model(docs_df, labels_df, fit_character_model(docs_df))
    fitted_model.save(spark, tmp_path / "model")
    loaded_model = ToxicityModel.load(spark, tmp_path / "model")
    score_cols = [model.score("text") for model in (fitted_model, loaded_model)]
    actual = collect_sorted_rows(
        create_documents_df(spark, UNSEEN_ROWS).select("doc_id", *score_cols)
    )
    assert all(before == after for _, before, after in actual)
    assert (actual[0][2] >= 0.7) == bool(n_rows)

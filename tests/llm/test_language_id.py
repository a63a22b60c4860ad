from zlib import crc32

import numpy as np
import pytest

from dealcast.errors import InputError
from dealcast.llm import queries
from dealcast.llm.language_id import (
    LanguageSettings,
    fit_language_model,
    identify_language,
    filter_by_language_score,
)
from tests.comparing import assert_rows
from tests.llm.corpus import documents, make_edge_case_rows, generate_text, read_rows

SYLLABLES = {
    "aa": "ta ren mo lis ku ä vor pe zi nå ul ges",
    "bb": "the ing sh ou wh ly ed and tion ble",
    "cc": "да не по ко ст ри жи вы ля му",
}
SETTINGS = LanguageSettings(max_training_rows=240, feature_bits=14, epochs=2)


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_text(n, 30, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 150)
    ]
    edge_cases = [
        (doc_id, text, "aa" if doc_id else None)
        for doc_id, text in make_edge_case_rows()
    ]
    return documents(
        spark, [*rows, *edge_cases, (999, "12 + 3", "no letters")], ", lang string"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, SETTINGS)


def test_held_out_predictions_are_accurate_and_calibrated(spark, small_data):
    labels = dict(read_rows(small_data, "documents", "doc_id", "lang"))
    predictions = queries.language_id(spark, small_data).collect()
    assert sorted(row.doc_id for row in predictions) == sorted(labels)
    assert all(
        row.held_out == (crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    held_out_rows = [
        row for row in predictions if row.held_out and row.lang_pred != "und"
    ]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out_rows])
    assert accuracy > 0.98
    assert np.mean([row.score for row in held_out_rows]) == pytest.approx(
        accuracy, abs=0.02
    )


def test_returns_prediction_for_every_edge_case_row(spark, model):
    docs_df = documents(spark, [*make_edge_case_rows(), (7, "1, 2 → 3")])
    result_df = identify_language(docs_df, model)
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    rows = result_df.collect()
    assert len(rows) == len(make_edge_case_rows()) + 1 and {
        row.place for row in rows
    } == {"mine"}
    for row in rows:
        if not any(map(str.isalpha, row.text or "")):
            assert (row.lang_pred, row.score) == ("und", 0.0)
        elif row.doc_id is None or row.doc_id > 0:
            assert row.lang_pred == "aa" and 0.5 < row.score <= 1


def test_prediction_uses_full_text(spark, model):
    text = f"{generate_text(1, 300, SYLLABLES['bb'])} {generate_text(2, 20_000, SYLLABLES['cc'])}"
    assert (
        identify_language(documents(spark, [(1, text)]), model).first().lang_pred
        == "cc"
    )


def test_filters_out_unknown_scripts_and_texts_without_letters(spark, model):
    docs_df = documents(
        spark,
        [
            (1, generate_text(5000, 20)),
            (2, "未知の文字だけで書かれた文書"),
            (3, "42"),
            (4, None),
        ],
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert_rows(filtered_df, docs_df.filter("doc_id = 1").collect())


def test_model_is_independent_of_partitioning(labelled, model):
    refit_model = fit_language_model(labelled.repartition(7), SETTINGS)
    assert model.languages == refit_model.languages == list(SYLLABLES)
    assert refit_model.temperature == model.temperature
    np.testing.assert_allclose(refit_model.weights, model.weights, atol=1e-4)


def test_stronger_l1_penalty_increases_sparsity(labelled, model):
    sparse_model = fit_language_model(
        labelled, LanguageSettings(240, feature_bits=14, epochs=2, l1=0.05)
    )
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_handles_untrained_model_and_empty_input(spark, model):
    docs_df = documents(spark, [(1, "words", None), (2, None, "aa")], ", lang string")
    untrained_model = fit_language_model(docs_df)
    predictions_df = identify_language(docs_df, untrained_model).select(
        "doc_id", "lang_pred", "score"
    )
    assert_rows(predictions_df, [(1, "und", 0.0), (2, "und", 0.0)])
    assert_rows(
        filter_by_language_score(docs_df, untrained_model).select("doc_id"), [(1,)]
    )
    assert_rows(identify_language(docs_df.limit(0), model), [])


def test_rejects_high_cardinality_label_column(spark):
    with pytest.raises(InputError, match="distinct values"):
        fit_language_model(spark.range(200).selectExpr("'word' AS text", "id AS lang"))

import zlib

import pytest

from cabstand.llm import language
from cabstand.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_languages,
    identify_languages,
)
from cabstand.llm.queries import document_languages
from tests.llm.support import (
    documents,
    frame,
    read_parquet_rows,
    with_conflicting_columns,
)
from tests.support import assert_rows

ENGLISH = (
    "the ferry leaves the harbour every morning and comes back with the evening tide"
)
GERMAN = "die Fähre verlässt jeden Morgen den Hafen und kommt mit der Abendflut zurück"
LABELLED_SCHEMA = "text string, lang string"


def test_accuracy_on_held_out_split(spark, data_dir):
    labels = {
        doc_id: lang
        for doc_id, lang, text in read_parquet_rows(
            data_dir, "documents", "doc_id", "lang", "text"
        )
        if lang and text
    }
    rows = [
        row
        for row in document_languages(spark, data_dir).collect()
        if row.doc_id in labels
    ]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) >= 0.97 * len(is_correct) and sum(
        row.rejected for row in rows
    ) <= 0.01 * len(rows)


def test_handles_edge_case_rows(spark):
    training_rows = [
        (ENGLISH, "en"),
        (ENGLISH, "en"),
        (GERMAN, "de"),
        (None, "fr"),
        ("12", "es"),
        (GERMAN, None),
    ]
    model = fit_languages(
        with_conflicting_columns(
            frame(spark, LABELLED_SCHEMA, training_rows), "passage", "draw"
        )
    )
    assert model.dictionaries == {
        "en": f" {ENGLISH} ".encode(),
        "de": f" {GERMAN.lower()} ".encode(),
    }

    mostly_german = f"{ENGLISH} " * 2000 + f"{GERMAN} " * 8000
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?"),
        (None, "THE EVENING TIDE"),
        (4, mostly_german),
        *[(5, GERMAN[:30])] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, rows), "lang_pred", "score", "rejected"
    )
    expected = [
        *((n, "und", True) for n in (1, 2, 3)),
        (None, "en", False),
        *((n, "de", False) for n in (4, 5, 5)),
    ]
    assert_rows(
        identify_languages(docs, model).select("doc_id", "lang_pred", "rejected"),
        expected,
    )
    assert_rows(
        drop_unidentified(docs, model),
        [(*row, "clash", "clash", "clash") for row in rows[3:]],
    )


def test_ties_and_unknown_scripts_have_zero_margin():
    assert LanguageModel({"b": ENGLISH.encode(), "a": ENGLISH.encode()}).classifier()(
        ENGLISH
    ) == ("b", 0.0)
    assert LanguageModel({"en": ENGLISH.encode()}).classifier()(
        "паром уходит утром"
    ) == ("en", 0.0)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = frame(spark, LABELLED_SCHEMA, [])
    model = fit_languages(empty_df)
    assert model.classifier()(ENGLISH) == ("und", 0.0)
    assert_rows(identify_languages(empty_df, model), [])


def test_rejects_too_many_labels(spark, monkeypatch):
    monkeypatch.setattr(language, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError):
        fit_languages(frame(spark, LABELLED_SCHEMA, [(ENGLISH, "en"), (GERMAN, "de")]))

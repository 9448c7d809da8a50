import pytest

from tests.llm.support import DOCUMENT_SCHEMA, with_conflicting_columns
from tonegrove.llm.language_id import fit_dictionaries, identify_languages
from tonegrove.llm.queries import language_predictions, read_table

ENGLISH = (
    "the weather was wonderful and everybody walked through the little village together"
)
GERMAN = (
    "das wetter war wunderbar und alle spazierten gemeinsam durch das kleine dörfchen"
)
LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(ENGLISH, "en")] * 3 + [
        (GERMAN, "de"),
        (None, "fr"),
        ("12", "it"),
        ("hola", None),
    ]
    return fit_dictionaries(
        spark.createDataFrame([*rows, ("what", "und")], LABELLED_SCHEMA)
    )


def predict_languages(spark, dictionaries, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    return [row[2:] for row in identify_languages(documents, dictionaries).collect()]


def test_query_has_high_holdout_accuracy_and_low_rejection_rate(spark, sample_dir):
    ground_truth = read_table(spark, sample_dir, "documents")
    rows = (
        language_predictions(spark, sample_dir).join(ground_truth, "doc_id").collect()
    )
    held_out = [row for row in rows if row.held_out]
    assert len(rows) == ground_truth.count() and 0.15 < len(held_out) / len(rows) < 0.25
    assert sum(row.lang_pred == row.lang for row in held_out) >= 0.97 * len(held_out)
    assert sum(row.rejected for row in rows) <= 0.02 * len(rows)
    assert all(0 <= row.score <= 1 for row in rows)


def test_fit_ignores_invalid_and_duplicate_rows(dictionaries):
    assert set(dictionaries) == {"de", "en"}
    assert dictionaries["en"].count(b"weather") == 1


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    predictions = predict_languages(
        spark, dictionaries, [None, "", " 12 !\u0301", "漢"]
    )
    assert predictions == [("und", 0.0, True)] * 3 + [("de", 0.0, True)]


def test_prediction_is_robust_to_case_repetition_and_length(spark, dictionaries):
    texts = [
        ENGLISH.upper().replace(" ", "!! "),
        "1 " * 1_000_000 + GERMAN,
        f"{ENGLISH} " * 5000,
    ]
    predictions = predict_languages(spark, dictionaries, texts)
    assert [(row[0], row[2]) for row in predictions] == [
        ("en", False),
        ("de", False),
        ("en", False),
    ]


def test_handles_single_language_no_languages_and_empty_input(spark, dictionaries):
    assert predict_languages(spark, {"en": dictionaries["en"]}, [GERMAN]) == [
        ("en", 1.0, False)
    ]
    empty_dictionaries = fit_dictionaries(spark.createDataFrame([], LABELLED_SCHEMA))
    assert predict_languages(spark, empty_dictionaries, [GERMAN]) == [
        ("und", 0.0, True)
    ]
    assert predict_languages(spark, dictionaries, []) == []


def test_preserves_duplicate_rows_and_extra_columns(spark, dictionaries):
    documents = with_conflicting_columns(
        spark.createDataFrame([(None, GERMAN)] * 2, DOCUMENT_SCHEMA), "score", "label"
    )
    predictions = identify_languages(documents, dictionaries)
    assert predictions.columns == [
        "doc_id",
        "text",
        "score",
        "label",
        "a.b c",
        "lang_pred",
        "rejected",
    ]
    assert [(row.label, row.lang_pred) for row in predictions.collect()] == [
        ("mine", "de")
    ] * 2


def test_fit_rejects_too_many_languages(spark):
    labelled = spark.createDataFrame(
        [("word", str(n)) for n in range(5)], LABELLED_SCHEMA
    )
    with pytest.raises(ValueError, match="more than 4"):
        fit_dictionaries(labelled, max_languages=4)


def test_fit_and_predict_tolerate_invalid_utf8(spark):
    # The invalid UTF-8 byte is synthetic test data.
    rows = [(ENGLISH.encode() + b" \xff end", "en"), (GERMAN.encode(), "de")]
    raw = spark.createDataFrame(rows, "text binary, lang string")
    labelled = raw.selectExpr("CAST(text AS STRING) AS text", "lang")
    predictions = identify_languages(labelled, fit_dictionaries(labelled))
    assert dict(predictions.select("lang", "lang_pred").collect()) == {
        "en": "en",
        "de": "de",
    }

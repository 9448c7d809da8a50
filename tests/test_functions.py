"""Tests for column functions against hand-computed expected values."""

import pytest
from pyspark.sql.functions import col

from tests.support.compare import assert_rows_equal
from tonegrove.functions import accounts, feature_text, identifiers, vectors
from tonegrove.runtime import create_small_dataframe

NAN, INF = float("nan"), float("inf")

EXAMPLES = {
    identifiers.track_id_from_path: {
        "a/000002.mp3": "000002",
        "a.b/b.c.mp3": "b.c",
        "a.b/c": "c",
    },
    identifiers.parent_folder: {"a/b/1.mp3": "a/b", "1.mp3": "", "a\nb/1.mp3": "a\nb"},
    identifiers.track_number: {
        "000002": 2,
        "+2": None,
        "2\n": None,
        "": None,
        "9" * 19: None,
    },
    identifiers.requested_track: {" +3 ": 3, "-03": -3, "\t3": None, "3.0": None},
    identifiers.without_leading_zeros: {
        "002": "2",
        "000": "0",
        "0x": "0x",
        "": "",
        "01\n": "01\n",
    },
    identifiers.parse_song_id: {
        "Song 007 live": 7,
        " x\xa0-7": -7,
        "000002.mp3": 2,
        "2.mp3\n": None,
        "Song 3.mp3": None,
        "Song": None,
        None: None,
    },
    identifiers.song_style: {"2.mp3": "file", "2.mp3 3": "token", "2": "none"},
    accounts.valid_email: {
        "a@b.c@d": True,
        "a b@c.d": True,
        "@a@b.c": False,
        "a@b.": False,
    },
    accounts.meets_min_length: {" " * 8: True, "🎵" * 7: False},
    feature_text.parse_feature_text: {
        "[1.0, -2e-05]": [1.0, -2e-05],
        "[[1, -nan, -Infinity]]": [1.0, NAN, -INF],
        "[]": None,
        "[1 2]": None,
        "[1d]": None,
    },
    feature_text.restore_feature_text: {
        "[]": [],
        "[None, NaN]": [None, NAN],
        None: None,
    },
}


def apply_column_function(spark, function, values, data_type="string"):
    df = create_small_dataframe(
        spark, list(enumerate(values)), f"n int, value {data_type}"
    )
    return df.select("n", function("value"))


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_column_function_returns_expected_values(spark, function):
    examples = EXAMPLES[function]
    assert_rows_equal(
        apply_column_function(spark, function, examples),
        enumerate(examples.values()),
        0.0,
    )


def test_track_filename_zero_pads_without_truncating(spark):
    filenames_df = apply_column_function(
        spark, identifiers.track_filename, [2, 1234567], "bigint"
    )
    assert_rows_equal(filenames_df, enumerate(["000002.mp3", "1234567.mp3"]))


def test_only_complete_finite_vectors_are_valid(spark):
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1.0, None],
        [None, None],
        [1.0, NAN],
        [INF, 1.0],
        [-INF, 1.0],
    ]
    values = [[-1e308, 1e308], *invalid_vectors]
    result_df = apply_column_function(
        spark, lambda name: vectors.is_valid_vector(name, 2), values, "array<double>"
    )
    assert_rows_equal(result_df, enumerate([True] + [False] * len(invalid_vectors)))


def test_strict_parsing_error_includes_malformed_text(spark):
    parsed_df = apply_column_function(
        spark, lambda text: feature_text.parse_feature_text(text, True), ["[1,x]"]
    )
    with pytest.raises(Exception, match=r"Not a vector: \[1,x\]"):
        parsed_df.collect()


def test_samples_are_nested_by_fraction_and_vary_by_seed(spark):
    def collect_sample(fraction, seed):
        is_sampled = identifiers.in_sample(col("id").cast("string"), fraction, seed)
        return set(spark.range(5000).filter(is_sampled).collect())

    assert len(collect_sample(0.1, 1)) == pytest.approx(500, rel=0.15)
    assert collect_sample(0.1, 2) != collect_sample(0.1, 1) < collect_sample(0.3, 1)
    assert len(collect_sample(1, 1)) == 5000

import hashlib
import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gainwood.functions import draws, reviews
from gainwood.functions.information import entropy
from gainwood.functions.sql import constant, literal, quote
from gainwood.operators.frames import create_local_frame


def evaluate_expression(spark, expression: str, inputs: list) -> list:
    """Evaluate a SQL expression over string columns ``a`` and ``b`` for each input value or pair of values."""
    pairs = (value if isinstance(value, tuple) else (value, None) for value in inputs)
    df = create_local_frame(
        spark, [{"a": a, "b": b} for a, b in pairs], "a STRING, b STRING"
    )
    return [result for (result,) in df.selectExpr(expression).collect()]


@pytest.mark.parametrize(
    ("inputs", "flag"),
    [(["Y", "y"], True), (["N", "yes", "true", " Y", "Ｙ", "", None], False)],
)
def test_parse_yes_no_flag(spark, inputs, flag):
    assert set(evaluate_expression(spark, reviews.parse_yes_no_flag("a"), inputs)) == {
        flag
    }


@pytest.mark.parametrize(
    ("inputs", "bucket"),
    [
        (["1", "+1", "01", "0" * 30 + "1"], 1),
        (["2", "3", "4", "0", "6", "-1", "2147483647", "-2147483648"], 2),
        (["5", "abc", "1.0", " 1", "1 ", "1\n", "１", "+", ".", " ", "", None], 5),
        (["2147483648", "-2147483649", "9999999999", "1" + "0" * 30], 5),
    ],
)
def test_star_bucket(spark, inputs, bucket):
    assert set(evaluate_expression(spark, reviews.star_bucket("a"), inputs)) == {bucket}


@pytest.mark.parametrize(
    ("votes", "label"),
    [
        (
            [
                ("2", "3"),
                ("1", "1"),
                ("5", "2"),
                ("-3", "-4"),
                ("16777217", "33554432"),
                ("-2147483648", "-1"),
            ],
            True,
        ),
        (
            [
                ("1", "2"),
                ("0", "4"),
                ("3", "-4"),
                ("0", "0"),
                ("3", "0"),
                ("x", "4"),
                ("3", "x"),
                (None, "1"),
            ],
            False,
        ),
    ],
)
def test_helpful_label(spark, votes, label):
    assert set(evaluate_expression(spark, reviews.helpful_label("a", "b"), votes)) == {
        label
    }


@pytest.mark.parametrize("bounds", [(100, 300), (3, 7, 200)])
def test_body_bucket_counts_utf16_code_units_for_mixed_width_text(spark, bounds):
    texts = [
        wide * n + narrow * m
        for wide in "xé語😀"
        for narrow in "x語"
        for n in range(305)
        for m in (0, 1, 50)
    ]
    lengths = [len(text.encode("utf-16-be")) // 2 for text in texts]
    assert evaluate_expression(spark, reviews.text_length("a"), [*texts, None]) == [
        *lengths,
        0,
    ]
    buckets = [1 + sum(length >= bound for bound in bounds) for length in lengths]
    assert evaluate_expression(
        spark, reviews.body_bucket("a", bounds), [*texts, None]
    ) == [*buckets, 1]


@pytest.mark.parametrize(
    ("counts", "bits"),
    [("7L, 0L", 0.0), ("0L, 0L", 0.0), ("13L, 13L", 1.0), ("3L, 3L, 6L", 1.5)],
)
def test_entropy_is_exact_for_representable_values(spark, counts, bits):
    assert spark.sql(f"SELECT {entropy(f'array({counts})')}").first()[0] == bits


def test_draws_are_derived_from_md5_of_seed_and_key(spark):
    keys = ["", "é", *map(str, range(300))]
    expected = [
        int(hashlib.md5(f"7:{key}".encode()).hexdigest()[:8], 16) / 2**32
        for key in keys
    ]
    assert evaluate_expression(spark, draws.draw("a", 7), keys) == expected
    bounds = [0.0, 0.7, 1.0, expected[5], math.nextafter(expected[5], 1)]
    buckets = [sum(bound <= draw for bound in bounds) for draw in expected]
    assert (
        evaluate_expression(spark, draws.draw_bucket("a", bounds, 7), keys) == buckets
    )


@pytest.mark.parametrize(
    ("distribution", "mean", "variance"),
    [(draws.uniform, 0.5, 1 / 12), (draws.poisson, 1, 1)],
)
def test_distributions_have_expected_mean_and_variance(
    spark, distribution, mean, variance
):
    samples_df = spark.range(200_000).selectExpr(f"{distribution(1, 'id')} AS x")
    assert samples_df.selectExpr("avg(x)", "var_pop(x)").first() == pytest.approx(
        (mean, variance), abs=0.015
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            ["'", '"', "\\", "`", "${env:HOME}", "%", "_", "\n", "\0", "u0041", "😀"]
        )
    ).map("".join)
)
def test_sql_literals_preserve_special_characters(spark, text):
    df = spark.range(1).selectExpr(literal(text), constant([text], "ARRAY<STRING>"))
    assert tuple(df.first()) == (text, [text])


def test_quote_escapes_special_characters_in_column_names(spark):
    assert spark.range(1).toDF("a.b `c`").selectExpr(quote("a.b `c`")).columns == [
        "a.b `c`"
    ]

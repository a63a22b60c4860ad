import math
from datetime import date

import pytest
from pyspark.sql.functions import lit

from dealcast.errors import InputError, MissingColumnError
from dealcast.functions import columns, numeric, text
from dealcast.functions.dates import parse_day
from dealcast.runtime import create_local_df
from tests.comparing import assert_rows

INF, NAN = math.inf, math.nan

TEXT_CASES = {
    text.strip: {"\xa0 a b\t \n": "a b", " ": "", "\u200ba": "\u200ba", None: None},
    text.clean_name: {
        "Foo (100%) AS": "foo as",
        " Foo\xa0(45% Stake) ": "foo",
        "A (1 (2) x) B": "a x) b",
        "A (x\ny) (z)": "a",
        "Ærlig  (open": "ærlig  (open",
        "(all of it)": "",
        None: "",
    },
    text.bare_name: {
        "Foo AS": "foo",
        "Foo ASA": "foo",
        "Foo Oy AB": "foo",
        "Foo AB Oy": "foo ab",
        "Foo AS AS": "foo as",
        "Foo AS\n": "foo as",
        "Foo  Oyj": "foo",
        "Atlas": "atlas",
        "AS": "as",
    },
    text.match_key: {
        "Ærlig & Sønn, A/S_1": "ærlig   sønn  a s 1",
        "Ga\N{COMBINING RING ABOVE}rd²": "ga rd²",
        "\t-\xa0": "",
        None: None,
    },
    text.as_orgnr: {
        "000123": 123,
        " 1": None,
        "1\n": None,
        "-1": None,
        "9" * 19: None,
        "": None,
    },
    parse_day: {
        "2020-02-29": date(2020, 2, 29),
        "1900-01-01": date(1900, 1, 1),
        "2021-02-30": None,
        "2021-2-3": None,
        " 2021-02-03": None,
        "2021-02-03\n": None,
        "2021-02-03 10:00": None,
        "31.12.2019": None,
        "": None,
        None: None,
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    input_df = create_local_df(spark, [(value,) for value in cases], "value string")
    assert_rows(input_df.select("value", function("value")), cases.items())


def test_numeric_functions_return_zero_when_undefined(spark):
    rows = [
        (5.0, -10.0, -150.0, -50.0, math.log(6)),
        (1 - math.e, 1 - math.e, 0.0, 100.0, -1.0),
        (1.0, 0.0, 0.0, 0.0, math.log(2)),
        (0.0, 0.0, 0.0, 0.0, 0.0),
        (None, 1.0, 0.0, 0.0, 0.0),
        (NAN, 1.0, 0.0, 0.0, 0.0),
        (-INF, 1.0, 0.0, 0.0, 0.0),
        (1.0, INF, -100.0, 0.0, math.log(2)),
        (1e308, 1e-308, 0.0, 0.0, math.log(1e308)),
    ]
    amounts_df = create_local_df(spark, [row[:2] for row in rows], "x double, p double")
    growth = numeric.percent_growth("x", "p")
    percentage = numeric.percent_of("x", "p")
    result_cols = growth, percentage, numeric.signed_log("x")
    assert_rows(amounts_df.select("*", *result_cols), rows)


def test_column_names_are_normalized_unless_they_collide(spark):
    df = spark.range(1).select("id", lit(1), lit(2))
    normalized_df = columns.normalize_columns(
        df.toDF(" Target Company ", "Unnamed: 3", "A.B")
    )
    assert columns.drop_unnamed(normalized_df).columns == ["target company", "a.b"]
    with pytest.raises(InputError, match="deal"):
        columns.normalize_columns(df.toDF("Deal", " deal", "x"))


def test_missing_column_error_lists_available_columns(spark):
    with pytest.raises(MissingColumnError, match="navn.*Available columns: id"):
        columns.require_columns(spark.range(1), ["navn"], "registry")

import csv
import datetime
import io
import random
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from tests.support import collect_rows
from tillhouse.functions.csv import cast_field, split_fields
from tillhouse.functions.numbers import try_parse_number
from tillhouse.functions.places import fold_name
from tillhouse.functions.times import parse_time, seconds_between, try_parse_time
from tillhouse.schemas import AMOUNT, INTEGER, Field
from tillhouse.sources.frames import create_small_df


def evaluate(spark, expression, texts) -> dict:
    df = create_small_df(spark, [(text,) for text in texts], "text string").repartition(
        2
    )
    return dict(collect_rows(df.select("text", expression)))


def test_parse_time_returns_wall_clock_time_truncated_to_seconds(strained_spark):
    expected = {
        "2017-01-02 03:04:05": datetime.datetime(2017, 1, 2, 3, 4, 5),
        "2017-1-2 3:4:5": datetime.datetime(2017, 1, 2, 3, 4, 5),
        "  2017-01-02 03:04:05.9999999999 ": datetime.datetime(2017, 1, 2, 3, 4, 5),
        "2017-01-02 3:04": datetime.datetime(2017, 1, 2, 3, 4),
        "2016-2-29": datetime.datetime(2016, 2, 29),
        "2017-10-15 00:30:00": datetime.datetime(2017, 10, 15, 0, 30),
        "0001-01-01": datetime.datetime(1, 1, 1),
        "1582-10-10": datetime.datetime(1582, 10, 10),
        "9999-12-31 23:59:59": datetime.datetime(9999, 12, 31, 23, 59, 59),
        None: None,
    }
    assert evaluate(strained_spark, parse_time("text"), expected) == expected


def test_try_parse_time_returns_null_for_invalid_input(spark):
    texts = [
        *(
            "",
            " ",
            "2017",
            "2017-01",
            "17-01-02",
            "02017-01-02",
            "0000-01-01",
            "-2017-01-02",
            "2017/01/02",
            "now",
        ),
        *(
            "2017-02-29",
            "2017-13-01",
            "2017-01-00",
            "2017-01-02 24:00",
            "2017-01-02 03:60",
            "2017-01-02 03:04:60",
        ),
        *(
            "2017-01-02 03",
            "2017-01-02T03:04:05",
            "2017-01-02  03:04",
            "2017-01-02 03:04:05Z",
            "2017-01-02 03:04:05.",
        ),
        *("2017-01-02 03:04.5", "2017-01-02\n", "\t2017-01-02", "２０１７-01-02"),
    ]
    assert evaluate(spark, try_parse_time("text"), texts) == dict.fromkeys(texts)


def test_parse_time_error_includes_invalid_value(spark):
    with pytest.raises(SparkRuntimeException, match="2017-02-30"):
        evaluate(spark, parse_time("text"), ["2017-02-28", "2017-02-30"])


def test_seconds_between_ignores_dst_transitions(strained_spark):
    timestamps = (
        datetime.datetime(2017, 10, 14, 12),
        datetime.datetime(2017, 10, 15, 12, microsecond=250_000),
    )
    df = create_small_df(
        strained_spark, [timestamps], "a timestamp_ntz, b timestamp_ntz"
    )
    assert collect_rows(df.select(seconds_between("a", "b"))) == [
        (Decimal("86400.25"),)
    ]


@pytest.mark.parametrize(
    ("data_type", "step", "lowest", "highest"),
    [
        (INTEGER, "1", -(2**31), 2**31 - 1),
        (AMOUNT, "0.01", Decimal("-99999999.99"), Decimal("99999999.99")),
    ],
)
def test_try_parse_number_rounds_half_away_from_zero(
    spark, data_type, step, lowest, highest
):
    def parse_exact(text: str):
        with localcontext(prec=400):
            value = Decimal(text).quantize(Decimal(step), ROUND_HALF_UP)
        return value if lowest <= value <= highest else None

    choose = random.Random(1).choice
    parts = (
        ["", " "],
        ["", "-", "+"],
        ["0", "1", "2", "007", "99999999", "2147483647", "2147483648", "0" * 50 + "3"],
        ["", ".", ".5", ".005", ".995", ".004" + "9" * 60, ".4" + "9" * 60],
        ["", "", "e0", "E2", "e-1", "e+07", "e-70", "e70"],
        ["", "  "],
    )
    texts = {"".join(map(choose, parts)) for _ in range(2_000)} | {".5", "-.5e1"}
    assert evaluate(spark, try_parse_number(col("text"), data_type), texts) == {
        text: parse_exact(text) for text in texts
    }


def test_try_parse_number_handles_non_numeric_input_and_extreme_exponents(spark):
    expected = dict.fromkeys(
        ["", ".", "-", "e5", "1e", "1 2", "1,5", "0x10", "1d", "inf", "1\n", "\t1", "١"]
    )
    expected |= {
        "1e999999999999": None,
        "0e999999999999": 0,
        "1e-999999999": 0,
        "9" * 5_000 + "x": None,
    }
    assert evaluate(spark, try_parse_number(col("text"), INTEGER), expected) == expected


def test_split_fields_round_trips_csv_writer_output(spark):
    rng = random.Random(2)
    expected = {}
    for _ in range(500):
        lengths = rng.choices(range(5), k=rng.randint(1, 4))
        fields = [
            "".join(rng.choices('ab ,"\\\n\ré🙂', k=length)) for length in lengths
        ]
        line = io.StringIO()
        csv.writer(
            line, quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        ).writerow(fields)
        expected[line.getvalue().removesuffix("\r\n")] = fields
    expected['"' + '""x' * 50_000 + '",y'] = ['"x' * 50_000, "y"]
    assert evaluate(spark, split_fields(col("text")), expected) == expected


def test_split_fields_returns_null_for_malformed_quoting(spark):
    # Synthetic records, deliberately malformed.
    texts = [
        '"open',
        'a"b',
        'a""b',
        '"a"b',
        ' "a"',
        '"a" ,b',
        '"a"",b',
        "a\nb",
        "a\r",
        '"a\\"b"',
    ]
    assert evaluate(spark, split_fields(col("text")), texts) == dict.fromkeys(texts)


def test_max_length_counts_code_points_and_truncates_only_trailing_spaces(spark):
    expected = {
        "abc": "abc",
        "🙂🙂🙂": "🙂🙂🙂",
        "a     ": "a  ",
        "éé": "éé",
        "abcd": None,
        "abc\t": None,
        " abc": None,
    }
    assert (
        evaluate(spark, cast_field(col("text"), Field("name", max_length=3)), expected)
        == expected
    )


def test_fold_name_normalizes_case_accents_and_whitespace(spark):
    expected = {
        " São\t\r\nTOMÉ ": "sao tome",
        "Sa\N{COMBINING TILDE}o": "sao",
        "İzmir": "izmir",
        "Łódź": "łodz",
        "a\N{NO-BREAK SPACE}b": "a\N{NO-BREAK SPACE}b",
        "한": "\N{HANGUL CHOSEONG HIEUH}\N{HANGUL JUNGSEONG A}\N{HANGUL JONGSEONG NIEUN}",
        " ": "",
        None: None,
    }
    assert evaluate(spark, fold_name("text"), expected) == expected

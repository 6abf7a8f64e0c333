"""Column functions on small hand-made rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from epipanel.functions import (
    canonical_country,
    canonical_state,
    clamp_date,
    clean_name,
    null_tokens,
    pad_code,
    per_million,
    round_cents,
    to_number,
)
from epipanel.functions.text import strip_spaces


def one_col(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {type_}")


def test_clean_name_removes_notes_marks_and_outer_unicode_space(spark):
    raw = [" Alpha[1][b]† ", "Beta (More)", "\xa0Gamma\t", "a [x] b", "open[1", None, "\x1cDelta　"]
    got = [r[0] for r in one_col(spark, raw).select(clean_name("x")).collect()]
    assert got == ["alpha", "beta", "gamma", "a  b", "open[1", None, "delta"]


def test_clean_name_matches_python_strip_on_every_space_kind(spark):
    spaces = "".join(chr(c) for c in range(0x3001) if chr(c).isspace())
    raw = [spaces + "x y" + spaces]
    assert one_col(spark, raw).select(clean_name("x")).first()[0] == "x y"


def test_state_and_country_aliases(spark):
    st = [r[0] for r in one_col(spark, ["NYC", "NY", "CA", " nyc "]).select(canonical_state("x")).collect()]
    assert st == ["ny", "ny", "ca", "ny"]
    raw = ["Taiwan*", "US", "Russia", "Czechia[a]", "Congo (Kinshasa)", "Korea, South", None, "Cote d'Ivoire"]
    got = [r[0] for r in one_col(spark, raw).select(canonical_country("x")).collect()]
    assert got == ["taiwan", "united states", "russia", "czech republic", "dr congo", "south korea", None,
                   "ivory coast"]


def test_missing_tokens_are_exact_and_case_sensitive(spark):
    got = [r[0] for r in one_col(spark, ["NA", "na", "", " NA", "NaN", "x"]).select(null_tokens("x")).collect()]
    assert got == [None, "na", None, " NA", None, "x"]


def test_clamp_keeps_null_and_moves_outliers(spark):
    days = [dt.date(2019, 12, 31), dt.date(2021, 5, 5), dt.date(2099, 1, 1), None]
    got = [r[0] for r in one_col(spark, days, "date").select(clamp_date("x", "2023-06-01")).collect()]
    assert got == [dt.date(2020, 1, 1), dt.date(2021, 5, 5), dt.date(2023, 6, 1), None]


def test_pad_code_truncates_and_never_shortens(spark):
    got = [r[0] for r in one_col(spark, [1001.0, 1001.9, 123456.0, None], "double").select(pad_code("x", 5)).collect()]
    assert got == ["01001", "01001", "123456", None]


def test_to_number_accepts_only_plain_numbers(spark):
    raw = ["1,234", "1e3", "12d", "1,234[a]", "NaN", "—", " -5.5 ", None]
    got = [r[0] for r in one_col(spark, raw).select(to_number("x")).collect()]
    assert got == [1234.0, 1000.0, None, None, None, None, -5.5, None]


def test_per_million_divides_first_and_nulls_zero_population(spark):
    df = spark.createDataFrame([(5.0, 2e6), (5.0, None), (5.0, 0.0), (None, 1.0)], "x double, pop double")
    got = [r[0] for r in df.select(per_million("x", "pop")).collect()]
    assert got == [2.5, None, None, None]


def test_round_cents_is_half_even_on_the_scaled_double(spark):
    got = [r[0] for r in one_col(spark, [0.125, 0.545, 1.015, -0.001, None], "double")
           .select(round_cents("x")).collect()]
    assert got == [0.12, 0.55, 1.01, 0.0, None]
    assert str(got[3]) == "0.0"


def test_parse_date_fails_on_bad_text(spark):
    import pytest

    from epipanel.functions import parse_date

    df = one_col(spark, ["01/02/2021", "2021-01-02"])
    with pytest.raises(Exception, match="unparseable"):
        df.select(parse_date("x", "MM/dd/yyyy")).collect()
    assert df.limit(1).select(parse_date(F.col("x"), "MM/dd/yyyy")).first()[0] == dt.date(2021, 1, 2)


def test_outer_spaces_are_those_of_any_script(spark):
    spaces = [chr(i) for i in range(0x3001) if chr(i).isspace()]
    raw = [f"{space}a{space}b{space}" for space in spaces] + ["\u200bx\u200b", " ", None]
    got = [r[0] for r in one_col(spark, raw).select(strip_spaces("x")).collect()]
    assert got == [text if text is None else text.strip() for text in raw]

"""Column expressions against plain-Python statements of the same rules, on generated inputs."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crmflow.functions.render import render_double
from crmflow.functions.text import is_decimal_text, parse_decimal_text, split_fields, split_lines


def python_render(x):
    if x is None:
        return "0"
    text = str(Decimal(repr(x)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))
    text = text.rstrip("0").rstrip(".")
    if text in ("-0", ""):
        text = "0"
    return text.replace(".", ",")


def python_lines(text):
    if text.startswith("\ufeff"):
        text = text[1:]
    pieces = re.split(r"\r?\n", text)
    if pieces[-1] == "":
        pieces = pieces[:-1]
    return [p.split(";") for p in pieces]


SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
doubles = st.one_of(st.none(), st.floats(min_value=-1e12, max_value=1e12, allow_nan=False),
                    st.integers(-10**6, 10**6).map(lambda i: i / 10000), st.sampled_from([0.5, -0.00005, 0.00005, 2.0]))


@SETTINGS
@given(st.lists(doubles, min_size=1, max_size=40))
def test_double_text(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(render_double(df["x"])).collect()]
    assert got == [python_render(v) for v in values]


texts = st.text(alphabet=st.sampled_from(list("ab;\r\n ,.1Ж") + ["\ufeff"]), max_size=30)


@SETTINGS
@given(st.lists(texts, min_size=1, max_size=20))
def test_line_and_field_splitting(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(split_lines(df["t"]).alias("lines")).collect()
    got = [[line.split(";") for line in row.lines] for row in rows]
    assert got == [python_lines(v) for v in values]
    fields = df.select(split_fields(df["t"]).alias("f")).collect()
    assert [list(r.f) for r in fields] == [v.split(";") for v in values]


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("+-0123456789.,a ")), max_size=8), min_size=1, max_size=30))
def test_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    rows = df.select(is_decimal_text(df["t"]).alias("ok"), parse_decimal_text(df["t"]).alias("v")).collect()
    pattern = re.compile(r"[+-]?([0-9]+[.,]?[0-9]*|[.,][0-9]+)")
    for v, r in zip(values, rows):
        ok = pattern.fullmatch(v) is not None
        assert r.ok == ok
        assert r.v == (float(v.replace(",", ".")) if ok else None)

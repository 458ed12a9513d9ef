"""Column expressions on small hand-built rows, including odd ones."""

import pytest
from pyspark.sql import functions as F

from bitext.functions import (
    normalize_text,
    number_tokens,
    register_label,
    strip_quotes,
    stringify,
    tokenize_13a,
    training_prompt,
    chat_messages,
    chat_render,
)
from bitext.operators.corpus import domain_filter, length_filter


def one(spark, value, expr, schema="s string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("v")).collect()[0]["v"]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("a 　\u001fb\n", "a b"),
        ("a​b", "a​b"),
        (" \t\n　 ", ""),
        ("“a” ‘b’", '"a" ‘b’'),
        ("x  y\r\n\tz", "x y z"),
        (None, None),
    ],
)
def test_normalize_text(spark, text, expected):
    assert one(spark, text, normalize_text("s")) == expected


def test_normalize_is_idempotent(spark):
    rows = [("  “a”　　b  ",), (" x ",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string").select(normalize_text("s").alias("once"))
    twice = df.select("once", normalize_text("once").alias("twice")).collect()
    assert all(r["once"] == r["twice"] for r in twice)


@pytest.mark.parametrize(
    "mode,expected",
    [("none", '"a "b" c"'), ("enclosing", 'a "b" c'), ("all", "a b c")],
)
def test_strip_quotes_modes(spark, mode, expected):
    assert one(spark, '"a "b" c"', strip_quotes("s", mode)) == expected


def test_strip_quotes_keeps_quote_before_final_newline(spark):
    assert one(spark, 'said."\n', strip_quotes("s", "enclosing")) == 'said."\n'
    assert one(spark, ' "x"', strip_quotes("s", "enclosing")) == ' "x'


def test_stringify_fill(spark):
    assert one(spark, None, stringify("s")) is None
    assert one(spark, None, stringify("s", "nan")) == "nan"


def test_domain_filter(spark):
    df = spark.createDataFrame([("의학",), ("기초의학",), ("ICT",), (None,), (" 의학",)], "domain string")
    kept = sorted(r["domain"] for r in domain_filter(df).collect())
    assert kept == [" 의학", "기초의학", "의학"]


def test_length_filter_counts_code_points(spark):
    rows = [("a" * 10, "b" * 11), ("a" * 11, "b" * 11), ("폐😀a" * 4, "b" * 11), (None, "b" * 11)]
    df = spark.createDataFrame(rows, "input string, output string")
    kept = length_filter(df).collect()
    assert [r["input"] for r in kept] == ["a" * 11, "폐😀a" * 4]
    assert one(spark, "폐😀a", F.char_length("s")) == 3


@pytest.mark.parametrize(
    "text,tokens",
    [
        ("A 3.5-mm nodule, (left) lobe.", "A|3.5|-|mm|nodule|,|(|left|)|lobe|."),
        ("1,000 mg/day; patient's x-ray", "1,000|mg|/|day|;|patient's|x-ray"),
        ("폐에 3 mm 결절이 있다.", "폐에|3|mm|결절이|있다|."),
        ("a &amp; b<skipped>-\nc", "a|&|bc"),
        ("", ""),
    ],
)
def test_tokenize_13a(spark, text, tokens):
    assert "|".join(one(spark, text, tokenize_13a("s"))) == tokens


def test_tokenize_13a_null(spark):
    assert one(spark, None, tokenize_13a("s")) is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("3 mm", ["3 mm"]),
        ("3mm의", ["3 mm"]),
        ("3 cm", ["3 cm"]),
        ("19,075cm의 and 10mmHg, 4,518 mg/dL", ["10 mmHg", "19075 cm", "4518 mg/dL"]),
        ("7.4 mm or 88% of 2", ["2", "7.4 mm", "88 %"]),
        (None, []),
    ],
)
def test_number_tokens(spark, text, expected):
    assert one(spark, text, number_tokens("s")) == expected


@pytest.mark.parametrize(
    "text,label",
    [
        ("있습니다.", "polite"),
        ("있어요!", "polite"),
        ("있다.", "plain"),
        ("nodule", "other"),
        ("\n  \n관찰된다.”  \n(Translation note: x)", "plain"),
        ("   ", "other"),
        (None, "other"),
    ],
)
def test_register_label(spark, text, label):
    assert one(spark, text, register_label("s")) == label


def test_training_prompt(spark):
    df = spark.createDataFrame([("src", "tgt"), ("", "t"), (None, "t")], "i string, o string")
    got = [r["p"] for r in df.select(training_prompt("i", "o").alias("p")).collect()]
    assert got[0] == (
        "<med_translation>\n<en_to_ko>\n<source_text> src </source_text>\n"
        "<target_text> tgt </target_text>\n<end_translation>"
    )
    assert "<source_text>  </source_text>" in got[1]
    assert got[2] is None


def test_chat_prompt(spark):
    df = spark.createDataFrame([("Lung clear.",), (None,)], "text string")
    rows = df.select(chat_messages("text", "Do it.\n").alias("m")).select("m", chat_render("m").alias("p")).collect()
    assert [m["role"] for m in rows[0]["m"]] == ["system", "user"]
    assert rows[0]["p"] == (
        "<|start|>system\nDo it.\nEnglish: Lung clear.<|end|>\n<|start|>user\nKorean:<|end|>\n<|start|>assistant\n"
    )
    assert rows[1]["m"] is None and rows[1]["p"] is None

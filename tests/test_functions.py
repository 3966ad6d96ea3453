"""Column expressions: title case, postcodes, names, dates, scores and draws."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from martwright.functions import (
    add_days,
    get_quarter,
    hashed_uniform,
    join_name_parts,
    normalise_postcode,
    prcs_severity,
    register_sql_functions,
    score_label,
    severity_score,
    title_case,
    wales_offence_severity,
    weighted_choice,
    whole_number_between,
    year_month_label,
)


def test_title_case_starts_a_word_after_any_non_alphanumeric(spark):
    rows = [("o'brien-SMITH",), ("ann  lee",), (None,), ("ÉCOLE d'été 3rd",), ("KESTREL MOOR",), ("",)]
    df = spark.createDataFrame(rows, "s string").select(title_case("s").alias("t"))
    assert [r.t for r in df.collect()] == ["O'Brien-Smith", "Ann  Lee", None, "École D'Été 3rd", "Kestrel Moor", ""]


def test_title_case_splits_only_mixed_names_into_words(spark):
    df = spark.createDataFrame([("KESTREL moor 3RD",), ("a\tb",), ("ab\n",)], "s string")
    assert [r.t for r in df.select(title_case("s").alias("t")).collect()] == ["Kestrel Moor 3rd", "A\tB", "Ab\n"]
    # The quick way for plain names is part of the expression.
    assert "initcap" in str(title_case("s"))


def test_title_case_of_every_latin_letter_and_mark(spark):
    marks = [chr(c) for c in [*range(0x20, 0x180), *range(0x2010, 0x201A)] if chr(c) not in "\u0130\u0149\u0131\u017f\xdf"]
    rows = [(m, f"{m}aB{m}C {m}") for m in marks if m.isprintable()]

    def cased(text):
        return "".join(w[0].upper() + w[1:].lower() for w in re.findall(r"[^\W_]+|[\W_]", text))

    got = spark.createDataFrame(rows, "m string, s string").select("s", title_case("s").alias("t")).collect()
    assert [(r.s, r.t) for r in got if r.t != cased(r.s)] == []
    # Latin names with punctuation are not taken apart word by word.
    assert str(title_case("s")).count("initcap") == 2


def test_title_case_is_idempotent_and_ignores_input_case(spark):
    df = spark.createDataFrame([("mIxEd-case o'NEIL",), ("MIXED-CASE O'neil",)], "s string")
    out = df.select(title_case("s").alias("a"), title_case(title_case("s")).alias("b")).collect()
    assert out[0].a == out[1].a == out[0].b == "Mixed-Case O'Neil"


def test_sql_function_matches_column_helper(spark):
    register_sql_functions(spark)
    got = spark.sql("SELECT title_case(\"o'brien-SMITH\") AS t, get_quarter(CAST(NULL AS TIMESTAMP_NTZ)) AS q").first()
    assert got.t == "O'Brien-Smith" and got.q == 4


def test_postcode_normalisation(spark):
    rows = [(" jw1 9fs ",), ("JW1\t9FS",), ("",), ("   ",), (None,)]
    out = [r.p for r in spark.createDataFrame(rows, "s string").select(normalise_postcode("s").alias("p")).collect()]
    assert out == ["JW19FS", "JW19FS", None, None, None]


def test_name_parts_keep_two_spaces_for_missing_parts(spark):
    rows = [("Ann", None, "Lee"), (None, None, None), ("A", "B", "C")]
    df = spark.createDataFrame(rows, "a string, b string, c string").select(join_name_parts("a", "b", "c").alias("n"))
    assert [r.n for r in df.collect()] == ["Ann  Lee", "  ", "A B C"]


def test_quarter_of_missing_date_is_four_and_days_keep_time(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 9, 30),), (None,)], "d timestamp_ntz")
    out = df.select(get_quarter("d").alias("q"), add_days(F.col("d"), F.lit(3)).alias("p")).collect()
    assert [r.q for r in out] == [1, 4]
    assert out[0].p == dt.datetime(2024, 3, 13, 9, 30) and out[1].p is None


def test_year_month_label_has_no_padding(spark):
    df = spark.createDataFrame([(2019, 3), (None, None), (2012, 10)], "y int, m int")
    assert [r.l for r in df.select(year_month_label("y", "m").alias("l")).collect()] == ["2019-3", "-", "2012-10"]


def test_severity_mappings(spark):
    df = spark.createDataFrame([("Robbery",), ("robbery ",), ("Fraud",), (None,), ("Car theft",)], "t string")
    out = df.select(prcs_severity("t").alias("p"), wales_offence_severity("t").alias("w")).collect()
    assert [r.p for r in out] == ["High", "Unknown", "Low", "Unknown", "Medium"]
    assert [r.w for r in out] == ["HIGH", "LOW", "LOW", "LOW", "LOW"]
    scores = spark.createDataFrame([(" high ",), ("Medium",), ("low",), ("Unknown",), (None,)], "s string")
    got = scores.select(severity_score("s").alias("n")).withColumn("l", score_label("n")).collect()
    assert [(r.n, r.l) for r in got] == [(3, "High"), (2, "Medium"), (1, "Low"), (0, None), (0, None)]


def test_hashed_draws_do_not_depend_on_partitioning(spark):
    base = spark.range(2000).withColumn("src", F.lit("PRCS"))
    draw = whole_number_between(hashed_uniform(["src", "id"], "seed", "step"), 1, 29)
    one = {r.id: r.d for r in base.coalesce(1).select("id", draw.alias("d")).collect()}
    many = {r.id: r.d for r in base.repartition(7).select("id", draw.alias("d")).collect()}
    assert one == many
    assert min(one.values()) == 1 and max(one.values()) == 29


def test_weighted_choice_follows_the_weights(spark):
    choices = [("a", 0.2), ("b", 0.32), ("c", 0.288), ("d", 0.1536), ("e", 0.0384)]
    df = spark.range(20000).select(weighted_choice(hashed_uniform(["id"], "s", "t"), choices).alias("c"))
    counts = {r.c: r["count"] for r in df.groupBy("c").count().collect()}
    for value, weight in choices:
        assert abs(counts[value] / 20000 - weight) < 0.02

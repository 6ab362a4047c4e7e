"""Row-wise cleaning: MRN repair, time and date parsing, vocabularies, keywords."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from safeward.functions.exprs import DATES, SECONDS, from_code, to_code
from safeward.operators import cleaning


def _rows(spark, values, ddl="v string"):
    return spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i long, {ddl}")


def _by_i(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("i").collect()]


def test_repaired_mrn(spark):
    cases = [
        (73, "000000007O", "0000000073"),   # trailing O for the last digit
        (73, "000000008O", None),           # repaired text is not the padded id
        (73, "O000000073", None),           # leading O cannot be repaired
        (73, "1234567890", "1234567890"),   # no O: kept as typed
        (73, None, None),
        (73, "", ""),                       # empty and no O: kept
        (73, "00000073", "00000073"),       # a digit short, no O: kept
        (73, "000000007o", "000000007o"),   # lower-case o is an ordinary character
        (5, "000000000O", "0000000005"),
    ]
    df = spark.createDataFrame([(i, p, m) for i, (p, m, _) in enumerate(cases)],
                               "i long, patient_id long, mrn_norm string")
    out = cleaning.repair_identifiers(df)
    assert _by_i(out, "mrn_v2") == [(e,) for *_, e in cases]


TIME_CASES = [
    ("09.03.2024 07:15", dt.datetime(2024, 3, 9, 7, 15), None),
    ("2024-03-09 07:15", dt.datetime(2024, 3, 9, 7, 15), None),
    ("2024-03-31 02:30:10", dt.datetime(2024, 3, 31, 2, 30, 10), None),  # no zone involved
    ("2024-03-09 07:15:59 late entry", dt.datetime(2024, 3, 9, 7, 15, 59), None),
    (None, None, "missing"),
    ("", None, "missing"),
    ("  ", None, "missing"),
    ("??", None, "missing"),
    ("n/a", None, "missing"),
    ("Around noon", None, "unparsable"),
    ("YESTERDAY evening", None, "unparsable"),
    ("2024-14-01 07:15", None, "unparsable"),
    ("2024-00-01 07:15", None, "unparsable"),
    ("2024-02-30 07:15", None, "unparsable"),
    ("2024-03-01 24:00", None, "unparsable"),
    ("2024-03-01 23:60", None, "unparsable"),
    ("2024-03-09", None, None),
    ("N/A", None, None),
    ("last week", None, None),
    (" 2024-03-09 07:15", None, None),
    ("\t??", None, None),
]


def test_parse_timestamps(spark):
    df = _rows(spark, [v for v, *_ in TIME_CASES])
    out = cleaning.parse_timestamps(df, ["v"])
    assert _by_i(out, "v", "v_flag") == [(ts, flag) for _, ts, flag in TIME_CASES]


def test_parse_timestamps_strict_flags_other_text(spark):
    df = _rows(spark, ["2024-03-09", "last week", "2024-03-09 07:15"])
    out = cleaning.parse_timestamps(df, ["v"], strict=True)
    assert [f for (f,) in _by_i(out, "v_flag")] == ["unparsable", "unparsable", None]


def test_parse_timestamps_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
        df = _rows(spark, ["2024-03-31 02:30:10"])  # inside the Zurich spring-forward gap
        out = cleaning.parse_timestamps(df, ["v"]).first()
        assert out["v"] == dt.datetime(2024, 3, 31, 2, 30, 10) and out["v_flag"] is None
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


DATE_CASES = [
    ("2024-02-29", dt.date(2024, 2, 29), None),
    ("2023-02-29", None, "unparsable"),
    ("2024-3-1", None, "unparsable"),
    ("2024-13-05", None, "unparsable"),
    ("05.03.2024", None, "unparsable"),
    ("2024-03-05 00:00", None, "unparsable"),
    ("??", None, "unparsable"),
    (" 2024-03-05", None, "unparsable"),
    ("2024-03-05\n", None, "unparsable"),
    ("n/a", None, "missing"),
    (" n/a ", None, "missing"),
    ("N/A", None, "unparsable"),
    ("", None, "missing"),
    (None, None, "missing"),
]


def test_parse_dates(spark):
    df = _rows(spark, [v for v, *_ in DATE_CASES])
    out = cleaning.parse_dates(df, {"v": "d"})
    assert _by_i(out, "d", "d_flag") == [(d, f) for _, d, f in DATE_CASES]


CATEGORY_CASES = [
    ("FALL", "fall", None),
    (" fall ", "fall", None),
    ("fal", "fall", "non-standard"),
    ("Wrong Pat.", "wrong patient", "non-standard"),
    ("fall\t", None, "non-standard"),   # tabs are not trimmed
    ("", None, "non-standard"),
    ("unlisted", None, "non-standard"),
    ("Sturz", None, "non-standard"),   # made-up foreign-language entry
    (None, None, "missing"),
]


def test_standardize_category(spark):
    df = _rows(spark, [v for v, *_ in CATEGORY_CASES], "category string")
    out = cleaning.standardize_category(df)
    assert _by_i(out, "category", "category_flag") == [(c, f) for _, c, f in CATEGORY_CASES]


SEVERITY_CASES = [
    ("LOW", "low", None),
    (" Critical ", "critical", None),
    ("H", "high", "non-standard"),
    ("med", "medium", "non-standard"),
    ("crit", None, "non-standard"),
    ("l", None, "non-standard"),
    ("n/a", None, "non-standard"),
    ("??", None, "missing"),
    (" ", None, "missing"),
    (None, None, "missing"),
]


def test_standardize_severity(spark):
    df = _rows(spark, [v for v, *_ in SEVERITY_CASES], "severity string")
    out = cleaning.standardize_severity(df)
    assert _by_i(out, "severity", "severity_flag") == [(s, f) for _, s, f in SEVERITY_CASES]


@pytest.mark.parametrize("text,expected", [
    ("Delay after wrong dose administered", "medication error"),  # earlier rule wins
    ("NOTE: PATIENT NEARLY FELL", "fall"),
    ("patient  nearly fell", None),                                # inner spacing must match
    ("Aggressive visitor in corridor", "violence"),
    ("Routine note", None),
    (None, None),
])
def test_keyword_category(spark, text, expected):
    df = _rows(spark, [text], "description string")
    assert cleaning.classify_by_keywords(df).first()["category_reclassified"] == expected


def test_no_harm_phrase(spark):
    df = _rows(spark, ["Checked, No Harm found", "NO HARM.", "noharm", None], "d string")
    got = [r[0] for r in df.select(cleaning.contains_phrase(F.col("d"))).collect()]
    assert got == [True, True, False, False]


def test_words_survive_as_one_number(spark):
    words = {"a": ("x", "y"), "b": ("low", "high", "x")}
    rows = [(a, b) for a in (None, *words["a"]) for b in (None, *words["b"])]
    df = spark.createDataFrame(rows, "a string, b string").select(to_code(words).alias("code"))
    assert df.distinct().count() == len(rows)
    assert [tuple(r) for r in df.select(*(c.alias(n) for n, c in from_code(F.col("code"), words).items())).collect()] == rows
    with pytest.raises(Exception, match="unexpected b: y"):
        spark.createDataFrame([("x", "y")], "a string, b string").select(to_code(words)).collect()


def test_times_and_dates_travel_as_one_number(spark):
    columns = {"flag": ("missing",), "t": SECONDS}
    at = ["0000-01-01 00:00:00", "0099-12-31 23:59:59", "1969-12-31 23:59:59", "2024-02-29 07:08:09",
          "9999-12-31 23:59:59", None]
    df = spark.createDataFrame([(None, t) for t in at] + [("missing", None)], "flag string, t string").select(
        "flag", F.col("t").cast("timestamp_ntz"), F.col("t").cast("date").alias("day"))
    coded = df.select("*", to_code(columns).alias("code"), to_code({"day": DATES}).alias("day_code"))
    assert dict(coded.dtypes)["code"] == dict(coded.dtypes)["day_code"] == "bigint"
    back = from_code(F.col("code"), columns) | from_code(F.col("day_code"), {"day": DATES})
    assert coded.filter(~(F.col("flag").eqNullSafe(back["flag"]) & F.col("t").eqNullSafe(back["t"])
                          & F.col("day").eqNullSafe(back["day"]))).count() == 0
    assert coded.select("code", "day_code").distinct().count() == len(at) + 1
    with pytest.raises(ValueError):
        to_code({"t": SECONDS, "u": SECONDS})

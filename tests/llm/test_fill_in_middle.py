import re
from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from goldsmith.llm import fill_in_middle as fim

ODD = ["", None, "word", "  two  words\n\n", "naïve Straße 東京 🎉🎉x", "holds <M> itself", "<P", "a<", "S>b", "x" * 70_000, "1 a " * 30_000, "\x00\r\n\x85"]


@given(st.text(alphabet="abZ é🎉\n<>P1"), st.integers(0, 2**32 - 1), st.integers(0, 2**32 - 1))
def test_cut_points(text, first, second):
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted((first % (len(units) + 1), second % (len(units) + 1)))
    assert fim.cut_points(text, first, second) == (len(units), len("".join(units[:a])), len("".join(units[:b])))


def slow(doc, text):
    """The same by pieces."""
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    h = sha256(f"1:{doc}".encode()).hexdigest()
    h = [int(h[i:i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return doc, len(units), "plain", None, None, text
    form, output = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}") if h[3] % 100 < 20 else ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
    return doc, len(units), form, len(prefix), len(middle), output


def test_texts_are_rearranged_and_restored(spark):
    texts = [(i, ODD[i % len(ODD)], "x") for i in range(25 * len(ODD))] + [(3, "a repeated doc_id", "y")] * 2
    docs = spark.createDataFrame(texts, "doc_id long, text string, output string")
    rows = fim.fill_in_middle(docs).withColumn("restored", fim.restored_text()).collect()
    assert [tuple(r)[:-1] for r in rows] == [slow(doc, text) for doc, text, _ in texts]
    assert [r.restored for r in rows] == [text or "" for _, text, _ in texts]
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "no id here"), (None, None)], "doc_id long, text string")
    assert [r.n for r in fim.fill_in_middle(docs).collect()] == [5, 0]
    assert fim.fill_in_middle(docs.limit(0)).collect() == []


def test_shares_of_forms(spark):
    docs = spark.range(4000).selectExpr("id AS doc_id", "'some words' AS text")
    forms = {r.form: r["count"] for r in fim.fill_in_middle(docs, plain=50, suffix_first=50).groupBy("form").count().collect()}
    assert forms["plain"] == pytest.approx(2000, abs=150) and forms["spm"] == pytest.approx(1000, abs=150)


@pytest.mark.parametrize("marks", [("", "b", "c"), ("aba", "x", "y"), ("<a", "a>", "b"), ("abc", "b", "x"), ("a", "a", "b")])
def test_ambiguous_marks_are_refused(spark, marks):
    with pytest.raises(ValueError):
        fim.fill_in_middle(spark.createDataFrame([(1, "t")], "doc_id long, text string"), marks=marks)

import random
import re

from goldsmith.llm import secrets

#: All credentials here are made up for the test.
KEY = "AKIA" + "Q7" * 8
TOKEN = "wJalrXUtnFEMI0K7MDENGbPxRfiCYzz9EXAMPLEK"


def slow_base(text):
    """The three certain kinds by their plain patterns, then the length checks."""
    assign = r"""([pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, m.end(), "assign") for m in re.finditer(assign, text) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    out += [(m.start(), 2, m.end(), "hex") for m in re.finditer(r"[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(out)


def test_certain_spans_match_plain_patterns(spark):
    rng = random.Random(6)
    pieces = ["password", "PassWD", "ſecret", "secret", "toKen", "api_key", "APIKEY", "=", ": ", " ", '"', "'", "abcdef12", "x", "é", "\n",
              "0123456789abcdef", "deadbeef00", KEY, "AKIA", "Zz9", "-"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(0, 40))) for _ in range(600)] + [None, ""]
    docs = spark.createDataFrame([(i, t, "k") for i, t in enumerate(texts)], "doc_id long, text string, sure string")
    got = {r.doc_id: [tuple(s) for s in r.sure] for r in secrets.find_secrets(docs).collect()}
    assert got == {i: slow_base(t or "") for i, t in enumerate(texts)}


def linked(spark, *texts):
    rows = secrets.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[s.kind for s in r.linked] for r in sorted(rows)]


def test_weak_candidates_need_counterparts_nearby(spark):
    url = "https://db.example.org/x"
    assert linked(spark, f"{KEY} {TOKEN}", TOKEN, f"{KEY}{' ' * 600}{TOKEN}", f"{TOKEN} {url}", f"{url} {KEY} {TOKEN}",
                  f"client_id=someone {TOKEN}", "client_id=someone", f"see {url}", f"{KEY}{'.' * 250}\n{TOKEN}") == [
        ["token"], [], [], [], ["endpoint", "token"], ["account", "token"], [], [], ["token"]]


def test_assigned_and_long_tokens(spark):
    """An env file, and a session token of several hundred characters on either side of an access id."""
    env, long = f"AWS_ACCESS_KEY_ID={KEY}\nAWS_SECRET_ACCESS_KEY={TOKEN}\n", TOKEN * 15
    assert linked(spark, env, f"{KEY} {long}", f"{long}== {KEY}", f"client_id={TOKEN}", f"{TOKEN}=x {KEY}") == [
        ["token"], ["token"], ["token"], [], []]
    docs = spark.createDataFrame([(1, env)], "doc_id long, text string")
    assert secrets.redact_secrets(docs).first().text == "AWS_ACCESS_KEY_ID=[REDACTED]\nAWS_SECRET_ACCESS_KEY=[REDACTED]\n"


def test_many_parts_in_one_document(spark):
    text = f"{KEY} {TOKEN}\n" * 2000
    row = secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (len(row.sure), len(row.linked)) == (2000, 2000)


def test_redaction(spark):
    rows = [(1, f"é password = hunter22! {KEY} {TOKEN} https://a.example/b", "x"), (None, "clean", "y"), (3, None, "z"), (1, "clean", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _note string")
    got = sorted((tuple(r) for r in secrets.redact_secrets(docs).collect()), key=str)
    want = [(1, "é [REDACTED]! [REDACTED] [REDACTED] https://a.example/b", "x"), *rows[1:]]
    assert got == sorted(want, key=str)
    assert secrets.redact_secrets(docs.limit(0)).collect() == []

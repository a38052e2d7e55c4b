"""Find credentials in text, also those that only show by their company.

Some secrets announce themselves: an assignment to a password, an access key
id, a long hexadecimal string. Others look like any random token. A credential
has parts, though: an identifier, a secret, an endpoint. A weak candidate for
one part is reported only when its counterparts stand near it in the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.repeats import identified, join_by_document
from goldsmith.llm.staging import keeps_columns, stage

#: Parts within so many characters of each other belong to one credential.
SCOPE = 300

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
#: Weak candidates: a random token, an account name, the address of a service.
TOKEN = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])")
ACCOUNT = re.compile(r"""(?:client_?id|access_?key_?id|user_?name|account_?id)["']?\x20*[:=]\x20*["']?([A-Za-z0-9@._-]{4,})""", re.I | re.A)
ENDPOINT = re.compile(r"(?:https?|jdbc:[a-z0-9]+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3)://[^\s\"'<>]{4,200}")

#: Kinds in the order in which spans with one start are listed, and the part each one is.
KINDS = {"assign": "secret", "access": "identifier", "hex": "secret",
         "token": "secret", "account": "identifier", "endpoint": "endpoint"}
#: Which other parts must be near a weak candidate.
NEEDS = {"token": ["identifier"], "account": ["secret"], "endpoint": ["identifier", "secret"]}

_WORDS = (b"passw", b"secret", b"token", b"api")
_RUNS = bytes.maketrans(bytes(range(256)), bytes(
    2 if chr(c) in "0123456789abcdef" else 1 if chr(c).isalnum() and c < 128 or chr(c) in "+/_-" else 0 for c in range(256)))
_ANY = bytes.maketrans(b"\x02", b"\x01")


def find_parts(raw: bytes) -> tuple[list, list]:
    """Spans (kind, start, end) in code points: certain ones, and weak candidates.

    Quick searches over the bytes rule out most texts before any pattern runs.
    """
    lower, runs = raw.lower(), raw.translate(_RUNS)
    assign = any(w in lower for w in _WORDS)
    access, hexadecimal = b"AKIA" in raw, b"\x02" * 24 in runs
    token = b"\x01" * 32 in runs.translate(_ANY)
    if not (assign or access or hexadecimal or token):
        return [], []
    text, sure, weak = raw.decode("utf-8", "replace"), [], []
    if assign:
        sure += [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if access:
        sure += [("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    if hexadecimal:
        sure += [("hex", *m.span()) for m in HEX.finditer(text)]
    if token:
        weak += [("token", *m.span()) for m in TOKEN.finditer(text)]
    if sure or weak:
        weak += [("account", *m.span()) for m in ACCOUNT.finditer(text)]
        weak += [("endpoint", *m.span()) for m in ENDPOINT.finditer(text)]
    taken = sorted((a, b) for _, a, b in sure)
    weak = _apart(weak, taken) if weak and taken else weak
    return sure, weak


def _apart(weak: list, taken: list) -> list:
    """Weak candidates that no certain span overlaps; both walked in order of place."""
    out, i, reach = [], 0, -1
    for kind, a, b in sorted(weak, key=lambda x: x[2]):
        while i < len(taken) and taken[i][0] < b:
            reach = max(reach, taken[i][1])
            i += 1
        if reach <= a:
            out.append((kind, a, b))
    return out


_SPAN = pa.struct([("start", pa.int32()), ("nth", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
_SPANS = "array<struct<start: int, nth: int, end: int, kind: string>>"


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    order = {k: i for i, k in enumerate(KINDS)}
    for batch in batches:
        found = [find_parts(x.as_py()) for x in batch.column("text")]
        listed = [pa.array([[{"start": a, "nth": order[k], "end": b, "kind": k} for k, a, b in row[i]] for row in found], pa.list_(_SPAN))
                  for i in (0, 1)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("tag"), *listed], names=["doc_id", "tag", "sure", "weak"])


def _linked(found: DataFrame) -> DataFrame:
    """Weak candidates whose counterparts stand within the scope.

    What counts is the gap: from the end of one part to the start of the next.
    An address may also hold its counterparts. An interval join on cells as wide
    as the scope. Of each cell only the first and the last place of a role are
    kept: if any is near enough, one of them is. So a document full of secrets
    gives no more rows than it has candidates.
    """
    role = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    needs = F.create_map(*[x for k, v in NEEDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    part = found.where("size(weak) > 0").select("doc_id", "tag", F.explode(F.concat("sure", "weak")).alias("span")).withColumn(
        "role", role[F.col("span.kind")])
    cells = (part.select("doc_id", "tag", "role", F.expr("inline(array(struct('start' AS edge, span.start AS at), struct('end' AS edge, span.end AS at)))"))
             .groupBy("doc_id", "tag", "role", "edge", F.floor(F.col("at") / SCOPE).alias("cell")).agg(F.min("at").alias("low"), F.max("at").alias("high")))
    # Counterparts start after a candidate's end, or end before its start:
    places = F.expr(f"""inline(array(
        struct('start' AS edge, if(span.kind = 'endpoint', span.start, span.end) AS least, span.end + {SCOPE} AS most),
        struct('end' AS edge, span.start - {SCOPE} AS least, span.start AS most)))""")
    wanted = (part.where(F.col("span.kind").isin(*NEEDS)).select("doc_id", "tag", "span", F.explode(needs[F.col("span.kind")]).alias("role"))
              .select("*", places).withColumn("cell", F.explode(F.sequence(F.floor(F.col("least") / SCOPE), F.floor(F.col("most") / SCOPE)))))
    cells = cells.withColumnsRenamed({c: f"_{c}" for c in cells.columns})
    near = F.col("_low").between(F.col("least"), F.col("most")) | F.col("_high").between(F.col("least"), F.col("most"))
    met = wanted.join(cells, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("tag") == F.col("_tag")) & (F.col("edge") == F.col("_edge"))
                      & (F.col("cell") == F.col("_cell")) & (F.col("role") == F.col("_role")) & near, "left_semi")
    whole = met.groupBy("doc_id", "tag", "span").agg(F.size(F.collect_set("role")).alias("n")).where(
        F.col("n") == F.size(needs[F.col("span.kind")]))
    return whole.groupBy("doc_id", "tag").agg(F.collect_set("span").alias("linked"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credential spans of every document: doc_id, tag, ``sure`` and ``linked``.

    Both are lists of (start, nth, end, kind) in code points, end exclusive,
    sorted by start and then kind. ``sure`` has assignments, access key ids and
    long hexadecimal strings; ``linked`` the weak candidates that counterparts
    confirm. Null and empty texts have no spans. Repeated rows each get a row.
    Other columns are ignored.
    """
    found = stage(identified(docs).mapInArrow(_scan, f"doc_id long, tag int, sure {_SPANS}, weak {_SPANS}"), "secrets")
    joined = join_by_document(found.drop("weak"), _linked(found), "left")
    return joined.select("doc_id", "tag", F.sort_array("sure").alias("sure"),
                         F.sort_array(F.coalesce("linked", F.array().cast(_SPANS))).alias("linked"))


def listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("_spans").to_pylist()):
            if spans:
                out, at = [], 0
                for s in spans:
                    if s["start"] >= at:
                        out += [text[at:s["start"]], "[REDACTED]"]
                    at = max(at, s["end"])
                text = "".join(out) + text[at:]
            texts.append(text)
        names = [n for n in batch.schema.names if n != "_spans"]
        yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names], names=names)


@keeps_columns
def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret and identifier in ``text`` replaced by ``[REDACTED]``.

    Endpoints stay readable. All rows and all other columns are kept as they are.
    """
    spans = find_secrets(docs).where("size(sure) + size(linked) > 0").select(
        "doc_id", "tag", F.filter(F.sort_array(F.concat("sure", "linked")), lambda s: s["kind"] != "endpoint").alias("_spans"))
    spans = spans.dropDuplicates(["doc_id", "tag"]).withColumnsRenamed({"doc_id": "_doc", "tag": "_tag"})
    joined = docs.withColumn("text", F.col("text").cast("string")).join(
        spans, F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.hash("text") == F.col("_tag")), "left").drop("_doc", "_tag")
    schema = joined.drop("_spans").schema
    return joined.mapInArrow(_redact, schema)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials."""
    found = find_secrets(spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(F.col("sure")), 256).alias("base_sha256"),
                        listed(F.sort_array(F.concat("sure", "linked"))).alias("spans"))

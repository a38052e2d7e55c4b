"""Quality filter by weak supervision.

Simple rules vote for or against a document, or abstain. How far to trust each
rule is not set by hand: expectation-maximisation finds the accuracies under
which the votes of the whole collection agree best, and turns the votes of one
document into the probability that it is good. Everything runs as SQL
expressions; the estimation sees only the number of documents for each pattern
of votes, at most three to the power of the number of rules.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldsmith.llm.staging import stage

#: A document fails outright with fewer words, or with a larger percentage of repeated ones.
LEAST_WORDS, MOST_REPEATED = 50, 50

#: Name of each rule, when it votes against a document, and when it votes for it. Each looks at another side of
#: a text, as rules that see the same thing would outvote the others.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols < 0.02 * n_words"),
    "word_length": ("word_chars < 4.4 * n_words or word_chars > 7 * n_words", "word_chars between 4.6 * n_words and 6.2 * n_words"),
    "vocabulary": ("n_distinct < least(0.53 * n_words, 1500)", "n_distinct > least(0.6 * n_words, 1500)"),
    "repetition": ("n_repeat_words > 0.05 * n_words or n_dup_lines > 0.1 * n_lines", "n_repeat_words < 0.01 * n_words and n_dup_lines < 0.02 * n_lines"),
    "short": ("n_words < 60", "n_words >= 100"),
    "capitals": ("n_capitals > 0.1 * word_chars", "n_capitals < 0.05 * word_chars"),
    "shouting": ("n_marks > 0.2 * n_words", "n_marks < 0.05 * n_words"),
}

_SPACE = r"' \t\n\u000B\u000C\r'"

#: The words found twice or more in three-word windows. Each window becomes one
#: number, its hash above and its place in the low bits, so that sorting brings
#: equal windows together; neighbours with equal hashes are then compared by word.
_REPEAT_WORDS = """
element_at(transform(array(struct(words AS w, cast(ceil(log2(size(words) + 1)) AS int) AS b)), v ->
  element_at(transform(array(
    array_sort(transform(sequence(0, size(v.w) - 3), i ->
      shiftleft(xxhash64(v.w[i], v.w[i + 1], v.w[i + 2]), v.b) | i))), s ->
    size(array_distinct(flatten(transform(
      filter(transform(sequence(0, size(s) - 1), k -> CASE
          WHEN k > 0 AND shiftright(s[k], v.b) = shiftright(s[greatest(k - 1, 0)], v.b)
            AND v.w[place(s[k], v.b)] = v.w[place(s[greatest(k - 1, 0)], v.b)]
            AND v.w[place(s[k], v.b) + 1] = v.w[place(s[greatest(k - 1, 0)], v.b) + 1]
            AND v.w[place(s[k], v.b) + 2] = v.w[place(s[greatest(k - 1, 0)], v.b) + 2] THEN place(s[k], v.b)
          WHEN k + 1 < size(s) AND shiftright(s[k], v.b) = shiftright(s[least(k + 1, size(s) - 1)], v.b)
            AND v.w[place(s[k], v.b)] = v.w[place(s[least(k + 1, size(s) - 1)], v.b)]
            AND v.w[place(s[k], v.b) + 1] = v.w[place(s[least(k + 1, size(s) - 1)], v.b) + 1]
            AND v.w[place(s[k], v.b) + 2] = v.w[place(s[least(k + 1, size(s) - 1)], v.b) + 2] THEN place(s[k], v.b)
          END), p -> p IS NOT NULL),
      p -> array(p, p + 1, p + 2)))))), 1)), 1)
"""


def _expand(sql: str) -> str:
    """Write out place(x, b): the low b bits of x."""
    pattern = re.compile(r"place\((s\[(?:[^\[\]]|\([^)]*\))*\]), v\.b\)")
    return pattern.sub(r"cast(\1 & (shiftleft(1L, v.b) - 1) AS int)", sql)


def text_statistics(docs: DataFrame) -> DataFrame:
    """Counts over each whole text; words lie between ASCII white space."""
    trimmed = f"btrim(coalesce(cast(text AS string), ''), {_SPACE})"
    cut = docs.selectExpr(
        "doc_id", "coalesce(cast(text AS string), '') AS text",
        f"CASE WHEN {trimmed} = '' THEN array() ELSE split({trimmed}, '[\\\\x20\\\\x09-\\\\x0D]+') END AS words",
        f"filter(split(coalesce(cast(text AS string), ''), '\\n'), l -> btrim(l, {_SPACE}) <> '') AS lines")
    return cut.selectExpr(
        "doc_id", "cast(size(words) AS bigint) AS n_words",
        "cast(length(array_join(words, '')) AS bigint) AS word_chars",
        "cast(regexp_count(text, '[#*$%&|<>]') AS bigint) AS n_symbols",
        "cast(size(lines) - size(array_distinct(lines)) AS bigint) AS n_dup_lines",
        f"cast(CASE WHEN size(words) < 4 THEN 0 ELSE {_expand(_REPEAT_WORDS)} END AS bigint) AS n_repeat_words",
        "size(lines) AS n_lines", "size(array_distinct(words)) AS n_distinct",
        "regexp_count(text, '[A-Z]') AS n_capitals", "regexp_count(text, '!') AS n_marks")


def rule_accuracies(votes: DataFrame, rules: list[str], rounds: int = 50) -> tuple[float, dict[str, tuple[float, float]]]:
    """Share of good documents, and how often each rule that votes is right on good and on bad ones.

    The two rates differ: a rule against symbols says nothing about repeated
    lines, so it passes most bad documents, yet hardly ever blames a good one.
    Both are found from the votes alone. The estimation begins with most
    documents good and every rule right four times in five, which also says
    which of the two groups it finds is the good one.
    ``votes`` has a column for each rule (1 for good, -1 for bad, 0 to abstain)
    and ``n``, the number of documents. One small aggregate a round, until
    nothing moves by more than a thousandth.
    """
    good, right = 0.8, dict.fromkeys(rules, (0.8, 0.8))
    for _ in range(rounds):
        row = votes.selectExpr("*", f"{posterior(good, right)} AS p").selectExpr(
            "sum(n) AS all", "sum(n * p) AS good",
            *[f"sum(CASE WHEN `{r}` = {v} THEN n * {p} ELSE 0 END) AS `{r}_{name}`" for r in rules
              for name, v, p in (("gg", 1, "p"), ("gb", -1, "p"), ("bg", 1, "(1 - p)"), ("bb", -1, "(1 - p)"))]).first()
        if not row["all"]:
            break
        rate = lambda r, hit, miss: min(0.999, max(0.001, (row[f"{r}_{hit}"] + 1) / (row[f"{r}_{hit}"] + row[f"{r}_{miss}"] + 2)))
        new = {r: (rate(r, "gg", "gb"), rate(r, "bb", "bg")) for r in rules}
        new_good = min(0.99, max(0.01, row["good"] / row["all"]))
        moved = max(abs(x - y) for r in rules for x, y in zip(new[r], right[r]))
        moved, good, right = max(moved, abs(new_good - good)), new_good, new
        if moved < 1e-3:
            break
    return good, right


def posterior(good: float, right: dict[str, tuple[float, float]]) -> str:
    """SQL for the probability that a document with these votes is good."""
    weight = [f"CASE `{r}` WHEN 1 THEN {math.log(g / (1 - b))!r}D WHEN -1 THEN {math.log((1 - g) / b)!r}D ELSE 0D END"
              for r, (g, b) in right.items()]
    return f"1 / (1 + exp(-({math.log(good / (1 - good))!r}D + {' + '.join(weight)})))"


def judge_quality(docs: DataFrame) -> DataFrame:
    """Each document's statistics, ``base_failed``, ``quality`` (a probability) and ``kept``.

    A document is kept when it has at least 50 words, no more than half of them
    in repeated three-word windows, and is more likely good than bad. Null and
    empty texts have no words and fail. Repeated rows are judged alike, each for
    itself. Other columns are ignored.
    """
    cast = [f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END AS `{name}`" for name, (bad, good) in RULES.items()]
    voted = stage(text_statistics(docs).selectExpr("*", *cast), "votes")
    failed = f"(n_words < {LEAST_WORDS} OR 100 * n_repeat_words > {MOST_REPEATED} * n_words)"
    patterns = stage(voted.where(f"NOT {failed}").groupBy(*RULES).agg(F.count(F.lit(1)).alias("n")).coalesce(1), "vote-patterns")
    quality = posterior(*rule_accuracies(patterns, list(RULES)))
    return voted.selectExpr(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        f"{failed} AS base_failed", f"NOT {failed} AND {quality} >= 0.5 AS kept", f"{quality} AS quality")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are worth keeping, with the counts behind it."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"))

"""Find credentials in texts through a trigram index.

Each rule is a regular expression.  From it follows which three-letter pieces every match
must hold, as alternatives of pieces that all have to occur: ``(token|secret)=`` needs
``tok, oke, ken, en=`` or ``sec, ecr, cre, ret, et=``.  The index lists, for every piece that
some rule asks about, the texts that hold it.  Intersecting those lists gives the texts a
rule can match at all, and only they are searched with it.  A rule that has no such piece is
run over every text.

Pieces are compared in lower case, so the index serves rules for either case.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import let, row_key, running_sums, whole

MAX_ALTERNATIVES = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and how long a match's ``group`` must be."""

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0


_KEYWORDS = r"(?i:password|passwd|secret|token|api_?key)"
BASE_RULES = (
    Rule("assign", rf"""{_KEYWORDS}["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 1),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}", 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)
RULES = BASE_RULES + MORE_RULES


def _strings(parsed) -> list[str]:
    """Texts of which every match holds at least one; a zero byte stands for unknown text."""
    found = [""]
    for kind, value in parsed:
        if kind is op.LITERAL:
            part = [chr(value).lower()]
        elif kind is op.IN and all(member is op.LITERAL for member, _ in value):
            part = sorted({chr(code).lower() for _, code in value})
        elif kind is op.SUBPATTERN:
            part = _strings(value[3])
        elif kind is op.BRANCH:
            part = [text for branch in value[1] for text in _strings(branch)]
        elif kind is op.MAX_REPEAT and value[:2] == (0, 1):
            part = ["", *_strings(value[2])]
        elif kind is op.MAX_REPEAT and value[0] > 0:
            part = [f"{text}\0" for text in _strings(value[2])]
        else:
            part = ["\0"]
        if len(found) * len(part) > MAX_ALTERNATIVES:
            part = ["\0"]
        found = [a + b for a, b in product(found, part)]
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams that all must occur in a text the pattern matches.

    An empty list says that some match needs no trigram, so every text has to be searched.
    """
    alternatives = {frozenset(piece[i:i + 3] for piece in text.split("\0") for i in range(len(piece) - 2))
                    for text in _strings(_parser.parse(pattern))}
    if frozenset() in alternatives:
        return []
    return sorted(sorted(a) for a in alternatives if not any(b < a for b in alternatives))


def postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """(trigram, _row): which texts hold which of the given trigrams, each pair once per row."""
    lowered = docs.select(row_key("doc_id", "text").alias("_row"), F.lower(whole("text")).alias("text"))
    held = F.filter(F.array(*map(F.lit, trigrams)), lambda t: F.contains("text", t))
    return lowered.select("_row", F.explode(held).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """(_row, _rules): the rules whose trigrams a text holds, for texts that have any."""
    queries = [(rule.kind, number, trigram, len(alternative)) for rule in rules
               for number, alternative in enumerate(trigram_query(rule.pattern)) for trigram in alternative]
    asked = docs.sparkSession.createDataFrame(
        queries, "kind string, alternative int, trigram string, needed int")
    index = postings(docs, sorted({q[2] for q in queries}))
    # The queries number a few per rule, whatever the size of the corpus.
    return (index.join(F.broadcast(asked), "trigram")
            .groupBy("_row", "kind", "alternative", "needed").agg(F.count("*").alias("held"))
            .where(F.col("held") == F.col("needed"))
            .groupBy("_row").agg(F.collect_set("kind").alias("_rules")))


def _spans(text: Column, rule: Rule) -> Column:
    """The rule's matches in a text from left to right, as (start, kind, end) in characters.

    Regular expressions report the matched texts, not their places.  Cutting the text at the
    matches gives the gaps between them, and adding up gaps and matches gives the places.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    sized = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    pieces = F.arrays_zip(
        F.transform(gaps, F.length).alias("gap"), F.transform(matches, F.length).alias("match"),
        F.transform(sized, F.length).alias("size"))

    def places(pieces: Column) -> Column:
        ends = running_sums(F.transform(pieces, lambda p: p["gap"] + F.coalesce(p["match"], F.lit(0))))
        return F.transform(F.arrays_zip(pieces.alias("piece"), ends.alias("end")), lambda p: F.struct(
            (p["end"] - p["piece"]["match"]).alias("start"), F.lit(rule.kind).alias("kind"), p["end"].alias("end"),
            p["piece"]["size"].alias("size")))

    long_enough = F.filter(let(pieces, places), lambda s: s["size"] >= rule.min_length)
    return F.transform(long_enough, lambda s: F.struct(
        s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end")))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """(doc_id, secrets): the rules' matches in every whole text.

    ``secrets`` holds one (start, kind, end) per match, in characters and with an exclusive
    end, ordered by start and then by the order of ``rules``.  Matches of one rule do not
    overlap.  A null or empty text has none.  Repeated rows each come back; extra columns do
    not.
    """
    docs = docs.select("doc_id", "text")
    indexed = {rule.kind for rule in rules if trigram_query(rule.pattern)}
    found = candidates(docs, [rule for rule in rules if rule.kind in indexed])
    none = F.array().cast("array<struct<start:int,kind:string,end:int>>")
    spans = [F.when(F.array_contains("_rules", rule.kind), _spans(F.col("text"), rule)).otherwise(none)
             if rule.kind in indexed else _spans(F.col("text"), rule) for rule in rules]
    order = F.create_map(*[F.lit(x) for n, rule in enumerate(rules) for x in (rule.kind, n)])
    ranked = F.array_sort(F.transform(F.concat(*spans), lambda s: F.struct(
        s["start"].alias("start"), order[s["kind"]].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return (docs.withColumn("_row", row_key("doc_id", "text")).join(found, "_row", "left")
            .withColumn("text", whole("text"))
            .select("doc_id", F.transform(ranked, lambda s: F.struct(
                s["start"].alias("start"), s["kind"].alias("kind"), s["end"].alias("end"))).alias("secrets")))


def as_text(secrets: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

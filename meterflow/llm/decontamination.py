"""Find documents that contain benchmark questions, also with other numbers or names in them.

Questions and documents are brought to the same template: numbers, units after a number and
names become typed placeholders, other words are lower-cased.  Windows of eight template
words are then joined by hash.  Where a question lines up with a document, the values behind
the placeholders are compared: a copy may use other values, but must replace each value by
one and the same value throughout.  Otherwise the two merely share a form of words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.text import let, row_key, whole, words

WINDOW = 8
MIN_COVERAGE = 0.5
#: A question's windows are 24 bytes each; up to this many are broadcast (about 24 MB).
BROADCAST_WINDOWS = 1_000_000
UNITS = ("mm cm m km in ft mi mg g kg lb oz ml l s sec min h hr hrs days weeks months years "
         "meters metres miles grams kilograms pounds liters litres seconds minutes hours dollars euros percent")

_NUMBER = r"[$€£]?[+-]?\d[\d.,:/]*%?"
_NAME = r"(?<=[^\s.!?:]\s)\p{Lu}[\p{L}'’-]*"
#: Readings of a sentence's first word, as bits: a plain word, or a name.
PLAIN, NAMED = 1, 2


def template(text: Column) -> Column:
    """The text with typed placeholders for numbers, units and names, word for word.

    Other capitalised words, which open a sentence, are marked with \\u0002.
    """
    named = F.regexp_replace(text, _NAME, "\u0001name")
    marked = F.lower(F.regexp_replace(named, r"(?<!\S)(?=\p{Lu})", "\u0002"))
    numbered = F.regexp_replace(marked, rf"(?<!\S){_NUMBER}", "\u0001number")
    return F.regexp_replace(numbered, rf"(?<=\u0001number\s)(?:{'|'.join(UNITS.split())})\b", "\u0001unit")


def _window_size(tokens: Column) -> Column:
    """Words in each window of a question: all of them if it has fewer than ``WINDOW``."""
    return F.least(F.size(tokens), F.lit(WINDOW))


def _windows(rows: DataFrame, key: str, sizes: list[int] | None = None) -> DataFrame:
    """(key, place, window, reading) of every run of template words that has one of the sizes.

    Without sizes, the texts are questions.  A run with a sentence's first word in it has a
    window for each reading; any other run has one window for both.
    """
    def found(forms: Column) -> Column:
        plain, named = forms["plain"], forms["named"]

        def of_size(size: Column) -> Column:
            places = F.when(F.size(plain) >= size, F.sequence(F.lit(0), F.size(plain) - size))
            return F.coalesce(F.transform(places, lambda i: F.struct(
                i.alias("place"), F.xxhash64(F.slice(plain, i + 1, size)).alias("plain"),
                F.xxhash64(F.slice(named, i + 1, size)).alias("named"))), F.array())

        return F.concat(*[of_size(F.lit(n)) for n in sizes]) if sizes else of_size(_window_size(plain))

    def both(marked: Column) -> Column:
        hashed = lambda text: F.transform(words(text), lambda word: F.xxhash64(word))
        return F.struct(hashed(F.replace(marked, F.lit("\u0002"), F.lit(""))).alias("plain"),
                        hashed(F.regexp_replace(marked, r"\u0002[\p{L}'’-]*", "\u0001name")).alias("named"))

    window = lambda value, reading: F.struct(value.alias("window"), F.lit(reading).alias("reading"))
    plain, named = F.col("run.plain"), F.col("run.named")
    readings = (F.when(plain == named, F.array(window(plain, PLAIN | NAMED)))
                .otherwise(F.array(window(plain, PLAIN), window(named, NAMED))))
    return (rows.select(key, F.explode(let(let(template(whole("text")), both), found)).alias("run"))
            .select(key, "run.place", F.inline(readings)))


def _passage(item: Column, document: Column, shift: Column, reading: int) -> Column:
    """What windows found at one shift tell: their places, and (theirs, ours) of each placeholder in them."""
    places = F.array_compact(F.transform(shift["_found"], lambda f: F.when(f["reading"].bitwiseAND(reading) != 0, f["place"])))
    covered = F.array_distinct(F.flatten(F.transform(
        places, lambda p: F.sequence(p, p + _window_size(item) - 1))))

    def pair(i: Column) -> Column:
        word = F.get(item, i)
        value = F.startswith(word["form"], F.lit("\u0001"))
        if reading == NAMED:
            value |= F.startswith(word["form"], F.lit("\u0002"))
        return F.struct(word["value"].alias("theirs"), F.get(document, i + shift["_shift"]).alias("ours"), value.alias("slot"))

    def passage(pairs: Column) -> Column:
        slots = F.array_distinct(F.filter(pairs, lambda p: p["slot"]))
        return F.struct(F.size(places).alias("size"), F.array_sort(F.array_distinct(places)).alias("places"), slots.alias("slots"),
                        (F.exists(pairs, lambda p: ~p["slot"]) | _own(slots)).alias("telling"))

    return let(F.transform(covered, pair), passage)


def _own(slots: Column) -> Column:
    """Whether all values are the question's own."""
    return F.forall(slots, lambda p: p["theirs"] == p["ours"])


def _consistent(slots: Column) -> Column:
    """Whether each value of the question has one and the same replacement."""
    return F.size(F.array_distinct(F.transform(slots, lambda p: p["theirs"]))) == F.size(slots)


def _best_copy(passages: Column) -> Column:
    """(found, verbatim) of the passages that together hold most of the question with consistent values.

    Each passage in turn is joined by those that agree with it, the largest first.
    """
    def join(copy: Column, other: Column) -> Column:
        slots = F.array_union(copy["slots"], other["slots"])
        return F.when(_consistent(slots), F.struct(
            F.array_union(copy["places"], other["places"]).alias("places"), slots.alias("slots"))).otherwise(copy)

    def copy_from(first: Column) -> Column:
        return F.aggregate(passages, F.struct(first["places"].alias("places"), first["slots"].alias("slots")), join,
                           lambda copy: F.struct(F.size(copy["places"]).alias("found"), _own(copy["slots"]).alias("verbatim")))

    return F.array_max(F.transform(passages, copy_from))


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """(doc_id, item_id, coverage, verbatim): the benchmark questions each document contains.

    ``coverage`` is the share of the question's windows found in the document with
    consistent values; at least ``min_coverage`` makes a leak.  ``verbatim`` tells whether
    all values are the question's own.  A pair is reported once.  Null and empty texts, on
    either side, match nothing; an empty benchmark gives an empty result.
    """
    docs = docs.select("doc_id", "text", row_key("doc_id", "text").alias("_row"))
    items = (benchmark.select("item_id", "text").where(F.size(words(whole("text"))) > 0)
             .withColumn("_item", row_key("item_id", "text")))
    sizes = [row[0] for row in items.select(_window_size(words(F.col("text")))).distinct().collect()]
    asked = _windows(items, "_item").withColumnsRenamed({"place": "item_place", "reading": "item_reading"})
    if asked.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS:
        asked = F.broadcast(asked)
    # A question set among a document's words lies at one shift from its own start.
    reading = F.col("reading").bitwiseAND(F.col("item_reading"))
    found = F.struct(F.col("item_place").alias("place"), reading.alias("reading"))
    shifts = (_windows(docs, "_row", sizes or [WINDOW]).join(asked, "window").where(reading != 0)
              .groupBy("_row", "_item", (F.col("place") - F.col("item_place")).alias("_shift"))
              .agg(F.sort_array(F.collect_set(found)).alias("_found")))
    total = F.greatest(F.size(words(F.col("item_text"))) - WINDOW + 1, F.lit(1))
    wanted = items.select("_item", "item_id", F.col("text").alias("item_text"), total.alias("_total")).distinct()
    places = F.array_distinct(F.flatten(F.transform("_shifts", lambda s: s["_found"]["place"])))
    likely = (shifts.groupBy("_row", "_item").agg(F.collect_list(F.struct("_shift", "_found")).alias("_shifts"))
              .join(wanted, "_item").where(F.size(places) >= F.col("_total") * min_coverage))
    aligned = F.arrays_zip(words(F.lower("item_text")).alias("value"), words(template(F.col("item_text"))).alias("form"))
    texts = F.struct(aligned.alias("item"), words(F.lower(whole("text"))).alias("document"))

    def passages(both: Column) -> Column:
        told = F.flatten(F.transform("_shifts", lambda s: F.array(
            *[_passage(both["item"], both["document"], s, reading) for reading in (PLAIN, NAMED)])))
        usable = F.filter(told, lambda p: (p["size"] > 0) & p["telling"] & _consistent(p["slots"]))
        return F.sort_array(F.array_distinct(usable), asc=False)

    # The filter follows the aggregation, or Spark would compare the texts once more for it.
    copy = let(let(texts, passages), _best_copy)
    return (docs.join(likely, "_row").select("doc_id", "item_id", "_total", copy.alias("_copy"))
            .groupBy("doc_id", "item_id")
            .agg(F.max(F.struct((F.col("_copy.found") / F.col("_total")).alias("coverage"), "_copy.verbatim")).alias("_best"))
            .select("doc_id", "item_id", "_best.coverage", "_best.verbatim")
            .where(F.col("coverage") >= min_coverage))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """The documents without those that contain a benchmark question; all columns stay.

    Documents without an id are kept.
    """
    leaking = find_leaks(docs, benchmark, min_coverage).select("doc_id").distinct()
    return docs.join(leaking, "doc_id", "left_anti").select(docs.columns)

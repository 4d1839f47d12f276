"""Benchmark questions hidden in documents, with their own or with other values."""

from __future__ import annotations

from meterflow.llm.decontamination import drop_leaking, find_leaks
from tests.llm.texts import ODD, documents, prose

ITEM = ("Yesterday a farmer called Alice picked 12 apples in the orchard and sold 5 of them to Boris, "
        "then Alice carried 12 kg of pears home. How many apples are left in her basket?")
REWORDED = ITEM.replace("Alice", "Maria").replace("Boris", "Pablo").replace("12", "48").replace(" 5 ", " 7 ")
MIXED = ITEM.replace("Alice picked 12", "Maria picked 48").replace("5 of", "12 of")
OTHER = "The museum near the old harbour opens at nine and closes late in the evening on most days."


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id bigint, text string")


def test_verbatim_and_reworded_copies(spark):
    texts = [ITEM, f"{prose(1, 50)} {ITEM} {prose(2, 900)}", f"{prose(3, 40)}. {REWORDED} {prose(4, 40)}",
             MIXED, prose(5, 500), OTHER[:40], *ODD, f"{OTHER}\n{ITEM}"]
    found = find_leaks(documents(spark, texts), benchmark(spark, [(1, ITEM), (2, OTHER), (3, None), (4, "")]))
    got = {(r.doc_id, r.item_id): r.verbatim for r in found.collect()}
    last = len(texts) - 1
    assert got == {(0, 1): True, (1, 1): True, (2, 1): False, (last, 1): True, (last, 2): True}


def test_leaking_documents_go_and_others_stay(spark):
    docs = documents(spark, [(1, ITEM), (2, prose(1, 80)), (None, prose(2, 9)), (3, None), (3, None)])
    kept = drop_leaking(docs, benchmark(spark, [(1, ITEM)]))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 3]
    assert drop_leaking(docs, benchmark(spark, [])).count() == 5
    assert find_leaks(docs.limit(0), benchmark(spark, [(1, ITEM)])).count() == 0


def leaks(spark, question, *texts):
    """Coverage and verbatim of the question in each text that contains it, by the text's number."""
    found = find_leaks(documents(spark, texts), benchmark(spark, [(1, question)]))
    return {r.doc_id: (round(r.coverage, 3), r.verbatim) for r in found.collect()}


def test_two_values_may_become_equal(spark):
    assert leaks(spark, ITEM, ITEM.replace("12", "8").replace(" 5 ", " 8 ")) == {0: (1.0, False)}


def test_a_copy_with_a_word_added_or_left_out(spark):
    question = ("On the first day of spring the baker Maria Lopez took a tray of warm bread to the market square, and "
                "in the evening the same baker Maria Lopez went home with an empty tray and some coins.")
    longer, shorter = question.replace("square, and", "square, and then"), question.replace("square, and", "square,")
    swapped = longer.replace("Maria", "Paula", 1)
    got = leaks(spark, question, longer, shorter, swapped)
    assert set(got) == {0, 1} and all(verbatim and 0.7 < coverage < 1 for coverage, verbatim in got.values())


def test_a_repeated_phrase_counts_once(spark):
    opening = "Which of the following statements is the best answer to"
    question = f"{opening} the problem of rising river levels near old towns?"
    lines = "\n".join(f"{opening} {prose(i, 12)}." for i in range(6))
    assert leaks(spark, question, lines, f"{lines}\n{question}") == {1: (1.0, True)}


def test_renamed_sentence_openers(spark):
    question = "Ann has 5 pens. Bob has 3 pens. Carl has 7 pens. How many pens do Ann, Bob and Carl have together?"
    renamed = question.replace("Ann", "Dora").replace("Bob", "Emil").replace("Carl", "Fay")
    assert leaks(spark, question, renamed, f"{prose(1, 30)} {renamed} {prose(2, 30)}") == {0: (1.0, False), 1: (1.0, False)}


def test_an_edited_opener_costs_only_its_own_windows(spark):
    question = f"The {OTHER[4:]} The garden behind it is open to all visitors until the last boat has left."
    got = leaks(spark, question, question.replace("The museum", "A museum"), question.lower())
    assert got[0][0] > 0.9 and got[1] == (1.0, True)


def test_short_questions_inside_longer_documents(spark):
    question = "What is the capital of Peru?"
    texts = [question, f"{prose(1, 60)}. {question} {prose(2, 60)}", f"{prose(3, 60)} the capital of Peru?", prose(4, 3)]
    assert leaks(spark, question, *texts) == {0: (1.0, True), 1: (1.0, True)}
    assert leaks(spark, "Why?", "He asked: Why? Nobody knew.", "Was it Bob? Nobody knew.") == {0: (1.0, True)}

import random

import pytest

from hashtide.llm.near_lines import remove_repeated_lines, within_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng, text, times):
    text = list(text)
    for _ in range(times):
        at = rng.randrange(len(text) + 1)
        text[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
    return "".join(text)


@pytest.mark.parametrize("edits", [0, 1, 2, 3])
def test_banded_distance_equals_the_full_table(edits):
    rng = random.Random(edits)
    left = ["".join(rng.choices("abc", k=rng.randrange(15))) for _ in range(2000)]
    right = [edited(rng, text, rng.randrange(6)) for text in left]
    assert list(within_edits(left, right, edits)) == [distance(a, b) <= edits for a, b in zip(left, right)]


def check(documents, edits=2, min_chars=20):
    texts = {r["doc_id"]: r["text"] for r in documents.select("doc_id", "text").collect()}
    seen, want = [], {}
    for doc in sorted(texts):
        lines = texts[doc].split("\n") if texts[doc] is not None else []
        near = lambda a, b: a == b or (min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits)
        kept, full = [], 0
        for line in lines:
            blank = not line.strip(" \t\x0b\x0c\r")
            full += not blank
            if blank or not any(near(line, other) for other in seen):
                kept.append(line)
            if not blank:
                seen.append(line)
        want[doc] = (full, len(lines) - len(kept), "\n".join(kept) if texts[doc] is not None else None)
    result = remove_repeated_lines(documents, edits, min_chars)
    assert result.columns[: len(documents.columns)] == documents.columns
    assert {r["doc_id"]: (r["n_lines"], r["n_removed"], r["text"]) for r in result.collect()} == want


def test_equals_brute_force(spark):
    rng = random.Random(8)
    base = ["".join(rng.choices("abcdefgh ", k=rng.randrange(18, 60))) for _ in range(25)]
    rows = [(i, "\n".join(edited(rng, rng.choice(base), rng.randrange(5)) for _ in range(rng.randrange(1, 7)))) for i in range(70)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    check(documents)
    check(documents, edits=1)


def test_odd_rows(odd_documents, no_documents):
    check(odd_documents.drop("n_words"))
    assert remove_repeated_lines(no_documents).count() == 0


def test_columns_named_like_helpers_survive(spark):
    documents = spark.createDataFrame([(1, "a b", 7, 8, 9), (2, "a b", 5, 6, 4)], "doc_id long, text string, gone int, _gone int, _id int")
    check(documents)
    assert sorted(tuple(r)[2:] for r in remove_repeated_lines(documents).collect()) == [(5, 6, 4, 1, 1), (7, 8, 9, 1, 0)]


def test_marks_of_a_common_line_meet_once(spark):
    """A line in every batch must not make join rows with the square of the batches."""
    from hashtide.llm import near_lines

    common = ["the very same line stands in each document of this corpus", "the very same line stands in each document of that corpus"]
    rows = [(i, f"{common[i % 2]}\nand line {chr(97 + i % 26) * 30} of its own") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(50)
    pairs = near_lines.near_line_pairs(near_lines.corpus_lines(frame))
    assert pairs.count() == 1
    assert remove_repeated_lines(frame).agg({"n_removed": "sum"}).first()[0] == 4000 - 26 - 1

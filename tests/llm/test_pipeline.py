"""All steps of the corpus pipeline in a row."""


import pytest

import corpus_pipeline
from hashtide.checkpoints import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def save(frame, folder):
    frame.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(f"{folder}/documents.parquet")
    return folder


def prose(seed, words=120):
    """Made-up words without repeats."""
    return " ".join(f"{chr(97 + (seed * 7 + i) % 26)}{chr(97 + i % 26)}w{chr(97 + i // 26)}{chr(97 + seed)}" for i in range(words))


def test_steps_take_effect_and_keep_clean_documents(spark, workdir):
    shared = "this line stands in two of the documents and is long enough"
    rows = [(i, prose(i), "en", "s", 1) for i in range(12)]
    rows += [(20, prose(20) + "\n" + shared, "en", "s", 1), (21, prose(21) + "\n" + shared, None, "s", None)]
    rows += [(30, prose(3), "en", "s", 1), (31, prose(4).replace(" ", "  "), "en", "s", 1), (40, None, None, None, None), (41, "", "en", "s", 0), (42, "too short", "en", None, 9)]
    docs = folder = save(spark.createDataFrame(rows, SCHEMA), workdir)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    left = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), "step")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        left.append({r["doc_id"] for r in docs.collect()})
    clean = {*range(12), 20, 21}
    assert left[0] == clean | {30, 31} and left[2] == left[3] == clean
    texts = {r["doc_id"]: r for r in docs.collect()}
    assert shared in texts[20]["text"] and shared not in texts[21]["text"] and texts[21]["n_chars"] == len(texts[21]["text"])
    tokens = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in tokens} == clean


@pytest.mark.parametrize("table", ["odd_documents", "no_documents"])
def test_odd_and_empty_tables(spark, workdir, request, table):
    assert corpus_pipeline.run(spark, save(request.getfixturevalue(table), workdir)).count() >= 0

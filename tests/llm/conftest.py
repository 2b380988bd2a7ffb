import pytest

# Rows made up for the tests: nulls, blanks, one word, repeats, odd white space and a long text.
ODD_TEXTS = [
    None, "", "   \n\t ", "one", "a b c d e", "a b c d e", "Über Straße 東京 🙂 \x1c x y", "line\n\nline\nline ", "\x0b\x0cfeed \r\n end",
    " ".join(f"w{i % 37}" for i in range(3000)), "same same same " * 40, "same same same " * 40,
]


@pytest.fixture()
def odd_documents(spark):
    """Odd texts with null languages and sources, a clashing extra column and repeated content."""
    rows = [(i, t, None if i % 3 == 0 else "en", None if i % 4 == 0 else f"s{i % 2}", None, i) for i, t in enumerate(ODD_TEXTS)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, n_words int"
    return spark.createDataFrame(rows, schema).repartition(3)


@pytest.fixture()
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")


@pytest.fixture()
def documents(spark, small):
    return spark.read.parquet(f"{small}/documents.parquet")

import pytest

# Texts made up for the tests: repeats under other white space, null, empty and one very long text.
TEXTS = [
    (5, "one two  three\tfour five"), (3, "one two three four five"), (9, "one two three four six"),
    (4, None), (8, ""), (2, " \n "), (7, "ONE two three four five"), (3, "one two three four five"),
    (None, "one two three four five"), (11, "straße größe ñandú 漢字 😀 a b c"), (12, "lorem ipsum dolor " * 90_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Rows with nulls, repeats and columns named like those that operators return."""
    rows = [(i, t, "en", "s", 0, "x", True, 1, "y") for i, t in TEXTS]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, n_chars long, row string, kept boolean, size long, hash string"
    ).repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")

import pytest

ODD = [None, "", " \n\t", "word", "a b", "Ünï ½ çödé 漢字", "same text here twice", "same text here twice", "x" * 5000, "long word list " * 4000]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Missing, empty, very short, very long and repeated texts, with columns that operators also add; made up for the tests."""
    rows = [(k, t, "x", 1.5, True) for k, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, score double, kept boolean")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the package, too.
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of documents from texts; ids count from 0."""
    def make(texts, sources=None):
        return spark.createDataFrame(
            [(i, t, "en", sources[i] if sources else "web") for i, t in enumerate(texts)],
            "doc_id long, text string, lang string, source string")
    return make

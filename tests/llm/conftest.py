import os

import pytest


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def frame(spark):
    """Builds a small table from rows and a schema."""
    return lambda rows, schema: spark.createDataFrame(rows, schema)

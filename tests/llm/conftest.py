import os

import pytest


@pytest.fixture(scope="session")
def data_dir_texts(spark) -> list[str]:
    """All texts of the smallest documents table."""
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "documents.parquet"))
    return [r.text or "" for r in docs.select("text").collect()]

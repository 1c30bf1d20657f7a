"""Shared pytest fixtures for the corpus operator tests."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    return corpus.write_tables(
        tmp_path_factory.mktemp("corpus"), corpus.generate_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return corpus.write_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture
def only_native(spark, monkeypatch) -> None:
    """Fail the test if it sends any Python function, such as a UDF, to the executors."""

    def fail_on_python_code(*args, **kwargs):
        raise AssertionError("Python code was sent to the executors")

    monkeypatch.setattr("pyspark.core.rdd._prepare_for_python_RDD", fail_on_python_code)

from pathlib import Path

import pytest

from tests.llm.corpus import make_synthetic_corpus, write_corpus


@pytest.fixture(scope="session")
def planted_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("planted"), **make_synthetic_corpus())


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("no_documents"))


@pytest.fixture(scope="session")
def large_sample_dir(sample_dir):
    """Return a directory of tables ten times the size of the sample, for measuring accuracy."""
    return str(Path(sample_dir).with_name("sf0.1"))

"""Input dataset fixtures for the text operator tests."""

import pytest


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    """Dataset of 1,000 documents in four languages, including duplicates, junk and secrets."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def small_corpus(data_root) -> str:
    """Smaller version of `corpus` with 200 documents."""
    return str(data_root / "sf0.001")

"""Fixtures for the corpus tests."""

import pytest

from payout_directory.llm import corpus


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, monkeypatch):
    """Run a test with a broadcast join, then with the shuffle join used when decisions exceed the broadcast limit."""
    if request.param == "shuffled":
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(corpus, "MAX_BROADCAST_ENTRIES", -1)

"""Fixtures for the corpus operators."""

import pytest

from siltgate.llm import blocks
from tests.llm.support import documents


@pytest.fixture
def no_documents(spark):
    return documents(spark, [], ", lang string")


@pytest.fixture
def small_blocks(monkeypatch):
    """Lower the size limits so that even a small corpus is split into many blocks and shards."""
    monkeypatch.setattr(blocks, "BLOCK_TEXT_BYTES", 4_000)
    monkeypatch.setattr(blocks, "KEYS_PER_SHARD", 1_000)

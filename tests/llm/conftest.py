from __future__ import annotations

import pytest

from tests.llm.made_up import DOCUMENTS_SCHEMA
from tillroll.llm import chunks, parcels, similar_sets


@pytest.fixture
def docs(frame):
    """Return a factory that builds a documents DataFrame from (doc_id, text) pairs."""
    return lambda rows: frame(list(rows), DOCUMENTS_SCHEMA)


@pytest.fixture
def tiny_chunks(monkeypatch):
    """Lower the chunk size and fan-out so even a small corpus needs many chunks and shards and several shuffles."""
    monkeypatch.setattr(chunks, "CHUNK_BYTES", 30_000)
    monkeypatch.setattr(parcels, "MAX_FAN_OUT", 2)


@pytest.fixture
def tiny_blocks(monkeypatch, tiny_chunks):
    """Lower the block size so even a small near-duplicate cluster spans many blocks."""
    monkeypatch.setattr(similar_sets, "BLOCK_MEMBERS", 512)
    monkeypatch.setattr(similar_sets, "BLOCK_ROWS", 4)

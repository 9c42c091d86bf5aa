"""Fixtures for the corpus operators."""

from __future__ import annotations

import pytest

from chatterlens.llm import linking
from chatterlens.llm.vocabularies import MULTILINGUAL_RANKS, tokenizer_file


@pytest.fixture(scope="session")
def ranks_path():
    return tokenizer_file(MULTILINGUAL_RANKS)


@pytest.fixture
def tiny_tiles(monkeypatch):
    """Reduce the tile size so that even small buckets are split, as in a large corpus."""
    monkeypatch.setattr(linking, "TILE_SIDE", 7)

import pytest

from rentframe.llm import recurrence


@pytest.fixture
def tiny_shards(monkeypatch):
    """Lower size limits so a small corpus produces many shards, skewed anchors and full buckets."""
    monkeypatch.setattr(recurrence, "SHARD_BYTES", 6000)
    monkeypatch.setattr(recurrence, "BUCKET_SYMBOLS", 30_000)
    monkeypatch.setattr(recurrence, "BLOCK_SYMBOLS", 4000)
    monkeypatch.setattr(recurrence, "MERGE_BYTES", 3000)
    monkeypatch.setattr(recurrence, "CROWDED_DOCUMENTS", 25)
    monkeypatch.setattr(recurrence, "CROWDED_SPELLINGS", 30)

import pytest

from hyeto.llm import scratch


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable broadcasting so that small tables exercise the large-table join path."""
    monkeypatch.setattr(scratch, "BROADCAST_BYTES", -1)

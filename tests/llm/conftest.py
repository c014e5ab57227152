import pytest

from dewline.llm import hot_keys


@pytest.fixture
def tiny_slices(monkeypatch):
    """Lower the skew threshold so that a key with only a few rows is treated as hot."""
    monkeypatch.setattr(hot_keys, "MIN_SLICE_ROWS", 2)

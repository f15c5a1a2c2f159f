import pytest

from trialmetry.llm import frames
from trialmetry.session import temporary_settings


@pytest.fixture
def large_tables(spark, monkeypatch):
    """Force the large-corpus code paths on small inputs: disable broadcasts and split hot keys."""
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(frames, "MIN_SLICE_ROWS", 1)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture
def sample_dir(data_root):
    return f"{data_root}/sf0.01"

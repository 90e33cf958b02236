import pytest

from skytally.operators.skew import MAX_GROUP_ROWS_SETTING


@pytest.fixture
def as_if_huge(settings, monkeypatch):
    """Force the large-data plans: treat keys with 3+ rows as skewed and never broadcast ids."""
    settings({MAX_GROUP_ROWS_SETTING: 2, "spark.sql.autoBroadcastJoinThreshold": -1})
    monkeypatch.setattr("skytally.llm.corpus.broadcast_if_few", lambda df: df)

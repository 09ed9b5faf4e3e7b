import re

import pytest

from offblock.llm import frames
from tests.llm.corpora import get_executed_plan


@pytest.fixture
def assert_native(monkeypatch):
    """Assert that the plans of a result and its materialized intermediate tables use no Python UDFs."""
    plans = []
    original_materialize = frames.materialize

    def materialize_spy(df, purpose):
        plans.append(get_executed_plan(df))
        return original_materialize(df, purpose)

    def assert_no_python_udfs(result):
        assert plans and not re.search(
            "Python|Pandas|Arrow", "".join([*plans, get_executed_plan(result)])
        )

    monkeypatch.setattr(frames, "materialize", materialize_spy)
    return assert_no_python_udfs

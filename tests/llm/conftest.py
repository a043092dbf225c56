import pytest

from wardcast.operators.joins import look_up


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold, and with a zero threshold to force salted joins."""
    if request.param == "salted":
        monkeypatch.setattr(look_up, "__defaults__", (0, "inner"))

from tests.conftest import spark  # shared session fixture

__all__ = ["spark"]

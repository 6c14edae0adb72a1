"""Fault injection that crashes a job after it writes data but before it commits."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from shiftledger.sources.files import Folder


@contextmanager
def stopped_before_commit(table: str, number: int):
    """Inject a failure just before commit ``number`` of ``table`` and assert that the job raises."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(f"/{table}") and name.endswith(f"{number:08d}.json"):
            raise RuntimeError("power cut")
        original_create_text(folder, name, text)

    with patch.object(Folder, "create_text", create_text_or_fail):
        with pytest.raises(Exception, match="power cut"):
            yield

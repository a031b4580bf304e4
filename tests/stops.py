"""Inject failures to simulate an interrupted job."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

import pytest

from quarterwatt.files import Folder

# Each step writes two journal entries. Before the first, nothing is committed; before the second, the step is partially applied.
BEFORE_NOTING, BEFORE_FINISHING = ".json", ".done"
parametrize_failure_stages = pytest.mark.parametrize(
    "stage", [BEFORE_NOTING, BEFORE_FINISHING], ids=["unnoted", "unfinished"]
)


@contextmanager
def stopped(stage: str, occurrence: int = 1) -> Iterator[None]:
    """Inject a failure before the nth journal write for `stage` (n = `occurrence`) and assert that the job raises."""
    original_create_text = Folder.create_text
    write_counter = count(1)

    def create_text_or_fail(folder: Folder, name: str, text: str = "") -> None:
        if name.endswith(stage) and next(write_counter) == occurrence:
            raise RuntimeError("stopped by the test")
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield

"""Tests for the optimisations that reduce Python worker overhead per task."""

import subprocess
import sys
import tempfile
from pathlib import Path

import pytest

from cytospark import session

_TWO_TASKS_SCRIPT = """
import gc, weakref
from cytospark.execution.workers import freeze_libraries

class Cycle:
    def __init__(self):
        self.itself = self

freeze_libraries()
garbage = weakref.ref(Cycle())
freeze_libraries()
gc.collect()
assert garbage() is None and gc.get_freeze_count() > len(gc.get_objects())
"""


def test_objects_created_after_gc_freeze_are_still_collected():
    repo_root = Path(session.__file__).parents[1]
    subprocess.run(
        [sys.executable, "-c", _TWO_TASKS_SCRIPT], cwd=repo_root, check=True, timeout=60
    )


@pytest.mark.parametrize(
    "master, folder, is_used",
    [
        ("local[2]", "/short", True),
        ("local[2]", "/long" * 20, False),
        ("yarn", "/short", False),
        (None, "/short", False),
    ],
)
def test_unix_sockets_require_local_master_and_short_temp_path(
    monkeypatch, master, folder, is_used
):
    monkeypatch.setattr(tempfile, "tempdir", folder)
    assert bool(session._socket_settings(master)) == is_used

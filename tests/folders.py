"""Where the test tables lie."""

from __future__ import annotations

import os


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs(*names: str) -> list[str]:
    """Existing data folders among ``names`` (e.g. 'sf0.01', 'odd')."""
    root = data_root()
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]

"""Where public tokenizer files lie."""

from __future__ import annotations

import os


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in `folder`, which the environment variable TOKENIZER_DIR names unless given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)

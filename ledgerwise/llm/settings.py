"""Where the tokenizer files are."""

from __future__ import annotations

import os


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)

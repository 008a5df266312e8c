"""Locate the vocabulary files of public tokenizers. The files are read on the machine that submits the job."""

import os
from pathlib import Path

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder`, which defaults to the `TOKENIZER_DIR` environment variable."""
    folder = folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not folder:
        raise ValueError(
            f"Pass the path of {name}, or set {TOKENIZER_DIR_ENV_VAR} to its folder"
        )
    return str(Path(folder, name))

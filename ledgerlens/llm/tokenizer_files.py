"""Where tokenizer files are found."""

from __future__ import annotations

import os
from pathlib import Path


def read_tokenizer(path: str | None, default: str) -> str:
    """The content of a tokenizer file: ``path``, else ``default`` in the folder TOKENIZER_DIR names.

    The driver reads the file once and sends its few megabytes along with the tasks.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default)).read_text(encoding="utf-8")

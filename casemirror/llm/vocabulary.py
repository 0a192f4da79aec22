"""Load public tokenizer files. They are read on the driver and their contents are serialised with the tasks."""

import base64
import os
from pathlib import Path


def resolve_tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(folder) / name


def read_ranks(rank_file: Path | str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one base64-encoded token and its rank per line."""
    lines = (
        line.split()
        for line in Path(rank_file).read_bytes().splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}

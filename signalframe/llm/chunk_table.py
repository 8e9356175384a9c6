"""Ids of distinct pieces of text, each encoded once.

A tokenizer whose tokens never cross certain places gives a chunk between two
such places the same ids wherever it stands. So a task encodes each distinct
chunk once and puts the ids of a text together by position.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

ENTRIES = 500_000


class ChunkTable:
    """``encode`` turns distinct chunks into packed ids. The table is emptied
    when it has ``entries`` chunks, which bounds its memory and changes no id."""

    def __init__(self, pattern: str, encode: Callable[[Sequence[str]], Sequence[bytes]], entries: int = ENTRIES):
        self.find = re.compile(pattern).findall
        self.encode = encode
        self.entries = entries
        self.ids: dict[str, bytes] = {}

    def packed(self, text: str) -> bytes:
        """The ids of a whole text."""
        chunks = self.find(text)
        known = self.ids
        if len(known) > self.entries:
            known.clear()
        new = list({c for c in chunks if c not in known})
        if new:
            known.update(zip(new, self.encode(new)))
        return b"".join(map(known.__getitem__, chunks))

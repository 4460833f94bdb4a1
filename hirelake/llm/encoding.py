"""Byte-level BPE encoding inside tasks, by the tokenizers library.

The job reads the tokenizer file once and ships its bytes, so executors need no
copy of the file. Each Python worker builds the encoder once.

White space never joins the word before it, so a text's ids are those of its
words, each with the white space in front of it. Ids of words seen before are
remembered, which makes encoding several times faster.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
from tokenizers import Tokenizer

# A word with the white space before it. Python also counts the separators
# \x1c to \x1f as white space, the tokenizer does not.
WORD = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|\s+")
# Words remembered per worker, and the longest that is.
REMEMBERED = 500_000
LONGEST = 40


def vocabulary_path(folder: str | None = None) -> str:
    """The tokenizer file in ``folder`` (by default the one TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def read_vocabulary(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


class WordIds(dict[str, bytes]):
    """Ids of words as the bytes of unsigned 32-bit numbers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) <= LONGEST and len(self) < REMEMBERED:
            self[word] = ids
        return ids


@lru_cache(maxsize=2)
def encoder(vocabulary: bytes) -> Callable[[str], np.ndarray]:
    """A function from text to its token ids (unsigned 32-bit)."""
    ids_of = WordIds(Tokenizer.from_buffer(vocabulary)).__getitem__
    return lambda text: np.frombuffer(b"".join(map(ids_of, WORD.findall(text))), np.uint32)


def as_texts(column) -> list[str]:
    """An Arrow string column as Python texts: nulls are empty, and bytes that
    are no valid UTF-8 become replacement characters."""
    return [(b or b"").decode("utf-8", "replace") for b in column.cast("binary").to_pylist()]

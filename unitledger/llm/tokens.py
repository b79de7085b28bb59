"""Token ids of whole texts, with each distinct word tokenized once per worker.

White space always separates tokens in the word-level vocabulary used here, so
the ids of a text are the ids of its space-separated chunks, one after another.
"""

from __future__ import annotations

import os
import struct
from functools import lru_cache

from tokenizers import Tokenizer

VOCABULARY = "word_bpe_49k.json"
#: Distinct chunks a worker remembers; the cache is emptied beyond it, so memory stays bounded.
CACHED_CHUNKS = 250_000
#: Marks that are a token of their own when they end a word.
CLOSING_MARKS = frozenset(".,;:!?")
#: Below this character, lower case and letters mean the same to Python and to the vocabulary.
FIRST_UNCOMMON = "İ"


def default_vocabulary() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def byte_letters() -> dict[int, int]:
    """How byte-level vocabularies spell bytes: printable ones as themselves, the rest from U+0100 on."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    return {b: 256 + i for i, b in enumerate(others)}


class ChunkIds(dict):
    """Maps a chunk without spaces to its ids as little-endian unsigned 32-bit bytes."""

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.model = self.tokenizer.model
        self.letters = byte_letters()

    def __missing__(self, chunk: str) -> bytes:
        ids = self._tokenize(chunk)
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        self[chunk] = ids
        return ids

    def _tokenize(self, chunk: str) -> bytes:
        stem, mark = chunk[:-1], chunk[-1:]
        if mark in CLOSING_MARKS and stem.isalpha() and (stem.isascii() or max(stem) < FIRST_UNCOMMON):
            return self[stem] + self[mark]
        if chunk.isalpha() and (chunk.isascii() or max(chunk) < FIRST_UNCOMMON):
            spelled = chunk.lower()
            if spelled != chunk:
                return self[spelled]
            if not chunk.isascii():
                spelled = chunk.encode().decode("latin-1").translate(self.letters)
            ids = [token.id for token in self.model.tokenize(spelled)]
        else:
            ids = self.tokenizer.encode(chunk, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def of_text(self, text: str) -> bytes:
        if text.isascii() and "<|" not in text:  # special tokens are told apart by case
            text = text.lower()
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def chunk_ids(path: str) -> ChunkIds:
    """One cache per vocabulary and worker process; workers serve many tasks."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return ChunkIds(path)

"""Token ids of whole texts through a cache of their white-space-separated pieces.

No token of the supported tokenizers spans the border between a visible character and white
space that follows it.  A text is therefore cut there, every distinct piece is encoded once by
the tokenizers library and looked up afterwards; the joined ids equal those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa

#: Unicode white space; the control characters 1C-1F count as visible for the tokenizers.
SPACED = re.compile(r"[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+")
VISIBLE = re.compile(r"[\S\x1c-\x1f]+")

#: Text in which all libraries agree on what is a letter, a digit or white space.
LATIN = re.compile(r"[\n\r -~\xa1-\xac\xae-\u017f]*")
#: How byte-level BPE tokenizers of this kind split text before merging.
BYTE_LEVEL_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes that remembered pieces may take in a worker process, about, before it starts anew.
CACHE_BYTES = 128 << 20
#: Bytes of results that leave a task in one batch, about.
BATCH_BYTES = 8 << 20

_loaded: dict = {}


def read_tokenizer(path: str) -> str:
    """A tokenizer file's JSON; it is a few MB at most and travels with the job, so that
    executors need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def digest(tokenizer_json: str) -> str:
    return hashlib.sha256(tokenizer_json.encode()).hexdigest()


def load(tokenizer_json: str):
    """The tokenizer, without truncation or padding, made once per worker process."""
    key = ("tokenizer", digest(tokenizer_json))
    if key not in _loaded:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[key] = tokenizer
    return _loaded[key]


def byte_level_encoder(tokenizer_json: str) -> Callable[[list[str]], list[list[int]]]:
    """Encodes pieces for a byte-level BPE tokenizer without normaliser.

    Pieces of Latin letters, digits and signs go through tiktoken with the same vocabulary, which
    is several times faster and gives the same ids; all others go through the tokenizers library.
    """
    import tiktoken

    tokenizer, parts = load(tokenizer_json), json.loads(tokenizer_json)
    added = {token["content"] for token in parts["added_tokens"]}
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in parts["model"]["vocab"].items() if token not in added}
    fast = tiktoken.Encoding("pieces", pat_str=BYTE_LEVEL_WORDS, mergeable_ranks=ranks, special_tokens={})

    def encode(pieces: list[str]) -> list[list[int]]:
        return [fast.encode_ordinary(piece) if LATIN.fullmatch(piece) and not any(a in piece for a in added)
                else tokenizer.encode(piece, add_special_tokens=False).ids for piece in pieces]

    return encode


class Remembered(dict):
    """Results by text, forgotten all at once when they exceed ``limit`` bytes, about."""

    def __init__(self, limit: int = CACHE_BYTES):
        super().__init__()
        self.limit, self.held = limit, 0

    def make_room(self, texts: int, length: int) -> bool:
        """Count ``texts`` more results for texts of ``length`` in all; whether the others had to go."""
        full = self.held > self.limit
        if full:
            self.clear()
            self.held = 0
        self.held += 300 * texts + 12 * length
        return full


class PieceCache(Remembered):
    """What ``encode`` gives for each piece."""

    def __init__(self, encode: Callable[[list[str]], list]):
        super().__init__()
        self.encode = encode

    @classmethod
    def shared(cls, key: tuple, make: Callable[[], Callable[[list[str]], list]]) -> PieceCache:
        """The worker process's cache for ``key``; one for another key makes way for it."""
        if key not in _loaded:
            for other in [k for k, held in _loaded.items() if isinstance(held, cls)]:
                del _loaded[other]
            _loaded[key] = cls(make())
        return _loaded[key]

    def of(self, pieces: list[str]) -> list:
        """The value of each piece, in order."""
        values = list(map(self.get, pieces))
        if None in values:
            missing = list({piece for piece, value in zip(pieces, values) if value is None})
            if self.make_room(len(missing), sum(map(len, missing))):
                missing = list(set(pieces))
            self.update(zip(missing, self.encode(missing)))
            values = list(map(self.__getitem__, pieces))
        return values


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: Callable[[tuple], int]) -> Iterator[pa.RecordBatch]:
    """Rows as record batches of about ``BATCH_BYTES`` by ``size``."""
    held, total = [], 0
    for row in rows:
        held.append(row)
        total += size(row)
        if total >= BATCH_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, total = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of all batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))

"""Byte-pair encoding of whole texts by forced boundaries, and decoding.

Two neighbouring bytes that stand side by side in no token of the vocabulary can never be
merged across, so a word is certainly cut between them.  Each fragment between such cuts is
encoded on its own and remembered; a word's tokens are its fragments' tokens in order.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.settings import tokenizer_path
from ledgerwise.llm.tokens import VISIBLE, PieceCache, Remembered, digest, in_batches, load, read_tokenizer, text_rows

#: Bytes that remembered fragments may take, and as much again for words.
FRAGMENT_BYTES = 32 << 20
#: Symbols of a fragment up to which all its pairs are looked through for each merge.
SHORT = 64
#: Rank of a pair that is never merged.
NEVER = 1 << 62
#: Pieces whose words and lower case are the same for Python and the tokenizers library.
PLAIN = re.compile(r"[!-~À-ÖØ-öø-įĲ-ſ]*")
PLAIN_WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ſ]+|[0-9]|[^a-zß-öø-ſ0-9]+")
#: The settings of a tokenizer for which that holds.
PLAIN_SETTINGS = ("NFC \\s+ Lowercase", "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+")


class FragmentEncoder:
    """Encodes white-space-free pieces of text for a BPE tokenizer with a word-end mark."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load(tokenizer_json)
        parts = json.loads(tokenizer_json)
        model = parts["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.ids = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in reversed(list(enumerate(merges)))}
        self.joinable = {pair for s in map(self.symbols, self.ids) for pair in zip(s, s[1:])}
        self.added = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.known = Remembered(FRAGMENT_BYTES)
        self.words = Remembered(FRAGMENT_BYTES)
        steps = (parts.get("normalizer") or {}).get("normalizers", [])
        rule = next(iter((parts.get("pre_tokenizer") or {}).get("pretokenizers", [])), {}).get("pattern", {}).get("Regex")
        self.plain = PLAIN_SETTINGS == (" ".join(n.get("pattern", {}).get("Regex") or n["type"] for n in steps), rule)
        shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
        hidden = iter(range(256, 512))
        self.bytes = {b: chr(b if b in shown else next(hidden)) for b in range(256)}

    def symbols(self, token: str) -> list[str]:
        """Single characters (one per byte); the last carries the word-end mark, if there is one."""
        if self.end and token.endswith(self.end) and token != self.end:
            token = token[:-len(self.end)]
            return [*token[:-1], token[-1] + self.end]
        return list(token)

    def fragments(self, symbols: list[str]) -> Iterator[tuple[str, ...]]:
        begin = 0
        for i in range(1, len(symbols)):
            if (symbols[i - 1], symbols[i]) not in self.joinable:
                yield tuple(symbols[begin:i])
                begin = i
        yield tuple(symbols[begin:])

    def merged(self, fragment: tuple[str, ...]) -> list[str]:
        """Tokens of one fragment: the pair that was learned first is joined, again and again,
        the leftmost first where it repeats."""
        if (found := self.known.get(fragment)) is not None:
            return found
        parts = self.merged_short(fragment) if len(fragment) <= SHORT else self.merged_long(fragment)
        self.known.make_room(1, len(fragment))
        self.known[fragment] = parts
        return parts

    def merged_short(self, fragment: tuple[str, ...]) -> list[str]:
        """Looks through all pairs for each merge, which is quicker while they are few."""
        parts, rank_of = list(fragment), self.ranks.get
        ranks = [rank_of(pair, NEVER) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) != NEVER:
            at = ranks.index(least)
            parts[at] += parts.pop(at + 1)
            del ranks[at]
            if at:
                ranks[at - 1] = rank_of((parts[at - 1], parts[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank_of((parts[at], parts[at + 1]), NEVER)
        return parts

    def merged_long(self, fragment: tuple[str, ...]) -> list[str]:
        """Keeps the pairs in a heap, so that the time grows little faster than the fragment."""
        parts, ranks, end = list(fragment), self.ranks, len(fragment)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        due = [(ranks[pair], at) for at, pair in enumerate(zip(parts, parts[1:])) if pair in ranks]
        heapify(due)
        while due:
            rank, at = heappop(due)
            right = after[at]
            if right == end or ranks.get((parts[at], parts[right])) != rank:
                continue  # one of the two has been joined with another part since
            parts[at] += parts[right]
            parts[right], after[at] = "", after[right]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end and (rank := ranks.get((parts[left], parts[after[left]]))) is not None:
                    heappush(due, (rank, left))
        return [part for part in parts if part]

    def tokens(self, piece: str) -> tuple[list[int], list[str]]:
        ids, tokens = [], []
        for part in self.split_added.split(piece) if self.split_added else [piece]:
            if part in self.added:
                ids.append(self.added[part])
                tokens.append(part)
            elif part:
                part = self.tokenizer.normalizer.normalize_str(part) if self.tokenizer.normalizer else part
                for word, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(part):
                    for fragment in self.fragments(self.symbols(word + self.end)):
                        found = self.merged(fragment)
                        ids += map(self.ids.__getitem__, found)
                        tokens += found
        return ids, tokens

    def __call__(self, pieces: list[str]) -> list[tuple[int, str, str]]:
        out = []
        for piece in pieces:
            if self.plain and not any(a in piece for a in self.added) and PLAIN.fullmatch(piece):
                found = [self.words.get(word) or self.word(word) for word in PLAIN_WORDS.findall(piece.lower())]
                if len(found) > 1:
                    counts, ids, tokens = zip(*found)
                    out.append((sum(counts), " ".join(ids), " ".join(tokens)))
                else:
                    out += found
            else:
                ids, tokens = self.tokens(piece)
                out.append((len(ids), " ".join(map(str, ids)), " ".join(tokens)))
        return out

    def word(self, word: str) -> tuple[int, str, str]:
        """Count, ids and tokens of one word in lower case, remembered."""
        symbols = self.symbols("".join(map(self.bytes.__getitem__, word.encode())) + self.end)
        tokens = [token for fragment in self.fragments(symbols) for token in self.merged(fragment)]
        self.words.make_room(1, len(word))
        self.words[word] = found = (len(tokens), " ".join(str(self.ids[t]) for t in tokens), " ".join(tokens))
        return found


_ENCODED = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Encode and decode every whole text.

    For tokenizers that drop white space, mark word ends and decode to tokens joined by spaces.
    Returns one row per input row: ``doc_id``, ``n_tokens``, ``ids`` (decimal ids joined by one
    space) and ``decoded`` (the text that the ids decode to).  A null, empty or white-space text
    has no tokens and decodes to the empty string.
    """
    source = read_tokenizer(tokenizer_file)
    if json.loads(source).get("decoder"):
        raise ValueError("only tokenizers without a decoder of their own are supported")
    key = digest(source)
    shared = docs.sparkSession.sparkContext.broadcast(source)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = PieceCache.shared(("fragments", key), lambda: FragmentEncoder(shared.value))

        def rows():
            for doc_id, text in text_rows(batches):
                found = [x for x in cache.of(VISIBLE.findall(text or "")) if x[0]]
                counts, ids, tokens = zip(*found) if found else ((), (), ())
                yield doc_id, sum(counts), " ".join(ids), " ".join(tokens)

        yield from in_batches(rows(), _ENCODED, lambda row: len(row[2]) + len(row[3]) + 16)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_tokens long, ids string, decoded string")


def token_digests(spark, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return encode_documents(docs, tokenizer_file or tokenizer_path("word_bpe_49k.json")).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

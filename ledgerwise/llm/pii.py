"""Personal data in whole texts: patterns, and terms that give a protected entity away.

Addresses and numbers are found by pattern.  Each distinct value is a protected entity, and the
words beside it are its context.  Over the whole corpus, a term discloses an entity as far as
seeing the term predicts the entity: different texts with both side by side, over all different
texts that hold the term.  Terms above the threshold are marked wherever they stand beside that entity, since
they would reveal it even after the entity itself is masked.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerwise.llm.columns import column
from ledgerwise.llm.components import stored
from ledgerwise.llm.tokens import text_rows
from ledgerwise.llm.words import blocks, hash_block

KINDS = ("email", "ip", "card", "phone")
#: What stands for a span of each kind in a sanitised text; disclosing terms are removed.
MASKS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": ""}

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
#: A match can only begin where a run of digits does; saying so keeps long runs linear.
_IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]++)(\.[0-9]++)(\.[0-9]++)")
_CARD = re.compile(r"[0-9]([ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_VISIBLE = re.compile(r"\S+")
#: Punctuation at the end of a word; white space with the punctuation before the next word.
_AFTER_WORD = re.compile(r"[.,;:!?()\"']++(?!\S)")
_BEFORE_WORD = re.compile(r"\s+[.,;:!?()\"']*")

#: Words on either side of an entity that are its context.
CONTEXT_WORDS = 6
#: Bits of the filter that counts are restricted by.
FILTER_BITS = 22


def _luhn(digits: str) -> bool:
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, end, kind)`` of all addresses and numbers, by start and then kind; ends are exclusive
    and positions count code points.  Per kind the matches are leftmost and do not overlap."""
    found, at, last = [], text.find("@"), 0
    while at >= 0:
        start = at
        while start > last and text[start - 1] in _LOCAL:
            start -= 1
        match = _DOMAIN.match(text, at) if start < at else None
        if match:
            last = match.end()
            found.append((start, last, 0))
        at = text.find("@", max(at + 1, last))
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(int(part) <= 255 for part in m[0].split(".") if len(part) < 1000) and max(map(len, m[0].split("."))) < 1000:
                found.append((m.start(), m.end(), 1))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), m.end(), 2))
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
                found.append((m.start(), m.end(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _context(text: str, start: int, end: int) -> list[tuple[int, int]]:
    """Positions of the words beside a span."""
    reach = 40 * CONTEXT_WORDS
    before = [(m.start() + max(0, start - reach), m.end() + max(0, start - reach))
              for m in _VISIBLE.finditer(text[max(0, start - reach):start])][-CONTEXT_WORDS:]
    after = [(m.start() + end, m.end() + end) for m in _VISIBLE.finditer(text[end:end + reach])][:CONTEXT_WORDS]
    return before + after


_SPAN = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])
_NEAR = pa.struct([("term", pa.int64()), ("entity", pa.int64()), ("context", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def plain_words(text: str) -> str:
    """The words of a text as terms are compared: in small letters, without punctuation at their ends,
    and with one space before each."""
    return _BEFORE_WORD.sub(" ", " " + _AFTER_WORD.sub("", text)).lower()


def _hashes(words: list[str]) -> np.ndarray:
    """One hash for each word; white space inside counts as a letter."""
    return hash_block([re.sub(r"\s", "_", w).encode("utf-8", "replace") or b"_" for w in words])[0].view(np.int64)


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 40
    for batch in batches:
        all_spans, all_near = [], []
        for text in batch.column(1).to_pylist():
            text, near = text or "", []
            spans = find_spans(text)
            taken = [(s, e) for s, e, _ in spans]
            for start, end, _ in spans:
                beside = [(s, e) for s, e in _context(text, start, end) if not any(s < e2 and s2 < e for s2, e2 in taken)]
                if beside:
                    words = [plain_words(text[s:e]).strip() for s, e in beside]
                    *terms, entity, context = _hashes([*words, text[start:end].lower(), "_".join(words)]).tolist()
                    near += [dict(term=t, entity=entity, context=context, start=s, end=e)
                             for t, w, (s, e) in zip(terms, words, beside) if w]
            all_spans.append([dict(start=s, end=e, kind=KINDS[k]) for s, e, k in spans])
            all_near.append(near)
        rows = pa.array(range(number, number + batch.num_rows), pa.int64())
        number += batch.num_rows
        yield pa.RecordBatch.from_arrays([rows, batch.column(0), batch.column(2), pa.array(all_spans, pa.list_(_SPAN)),
                                          pa.array(all_near, pa.list_(_NEAR))], ["row", "kept", "content", "spans", "near"])


def _holders(bits: np.ndarray):
    """Hashes of the distinct words of each text that the filter lets through, with the text's content hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, contents = [], batch.column(1).to_numpy()
            for begin, held in blocks([plain_words(text or "") for text in batch.column(0).to_pylist()]):
                hashes, first = hash_block(held)
                place = hashes & np.uint64((1 << FILTER_BITS) - 1)
                at = np.flatnonzero(bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))
                doc = np.searchsorted(first, at, side="right")
                doc, term = np.unique(np.stack([doc, hashes[at].view(np.int64)]), axis=1)
                found.append((term, contents[begin + doc - 1]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["term", "content"])
    return run


def disclosing_terms(near: DataFrame, docs: DataFrame, threshold: float, support: int) -> DataFrame:
    """``term``, ``entity`` of terms with at least ``support`` different contexts beside the entity, of
    which it stands beside the term in at least the share ``threshold`` of all different texts with the term."""
    pairs = near.groupBy("term", "entity").agg(F.count_distinct("context").alias("contexts"), F.count_distinct("content").alias("together"))
    pairs = stored(pairs.where(F.col("contexts") >= support).drop("contexts"), "term-entities")
    place = F.col("term").bitwiseAND((1 << FILTER_BITS) - 1)
    words = pairs.groupBy(F.shiftright(place, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast((term & {(1 << FILTER_BITS) - 1}) & 63 AS int))")).alias("bits")).collect()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    for r in words:  # a row for each word of the filter at most
        bits[r["at"]] = r["bits"]
    if not words:
        return pairs.select("term", "entity")
    held = docs.select("text", F.xxhash64("text")).mapInArrow(_holders(bits.view(np.uint64)), "term long, content long")
    held = held.unionByName(near.select("term", "content"))  # a term may touch its entity without a space between
    counted = held.groupBy("term").agg(F.count_distinct("content").alias("holders"))
    return pairs.join(counted, "term").where(F.col("together") >= threshold * F.col("holders")).select("term", "entity")


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), threshold: float = 0.5, support: int = 3) -> DataFrame:
    """All personal data of every whole text.

    Returns the columns ``keep`` of each row of ``docs`` and ``spans``, an array of ``start``, ``end``
    (exclusive, in code points) and ``kind`` (one of ``KINDS`` or ``term``) in order of start and kind.
    A null or empty text has none.  Repeated rows are all kept; copies of a text or context count once.
    """
    kept = F.struct(*(F.col(c) for c in keep)).alias("kept")
    source = docs.select(kept, "text", F.xxhash64("text").alias("content"))
    schema = (StructType().add("row", "long").add(source.schema["kept"]).add("content", "long")
              .add("spans", StructType.fromDDL("x array<struct<start:long,end:long,kind:string>>")["x"].dataType)
              .add("near", StructType.fromDDL("x array<struct<term:long,entity:long,context:long,start:long,end:long>>")["x"].dataType))
    found = stored(source.mapInArrow(_find, schema), "personal-data")
    near = found.where(F.size("near") > 0).select("row", "content", F.explode("near").alias("x")).select("row", "content", "x.*")
    terms = near.join(disclosing_terms(near, docs, threshold, support), ["term", "entity"])
    terms = terms.groupBy("row").agg(F.collect_set(F.struct("start", "end", F.lit("term").alias("kind"))).alias("terms"))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(F.expr(
        "array_sort(concat(spans, terms), (a, b) -> CASE WHEN a.start <> b.start THEN int(sign(a.start - b.start)) ELSE "
        "locate(a.kind, 'email ip card phone term') - locate(b.kind, 'email ip card phone term') END)"))
    return found.select("row", "kept", "spans").join(terms, "row", "left").select("kept.*", spans.alias("spans"))


def _masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if spans:
                parts, at = [], 0
                for s in spans:
                    if s["start"] >= at:
                        parts += [text[at:s["start"]], MASKS[s["kind"]]]
                    at = max(at, s["end"])
                text = "".join([*parts, text[at:]])
            texts.append(text)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["others", "text"])


def sanitise(docs: DataFrame, threshold: float = 0.5, support: int = 3) -> DataFrame:
    """``docs`` with personal data generalised to its kind and disclosing terms removed from ``text``.

    All rows and columns stay, whatever the columns are called; overlapping spans become the mask of
    the first.  A null text becomes an empty one, and repeated rows are masked alike."""
    places = {c: f"c{i}" for i, c in enumerate(docs.columns) if c != "text"}
    rows = docs.select(F.struct(F.lit(0).alias("n"), *(column(c).alias(place) for c, place in places.items())).alias("others"), "text")
    found = find_personal_data(rows, ("others", "text"), threshold, support)
    out = found.mapInArrow(_masked, StructType().add(found.schema["others"]).add("text", "string"))
    return out.select(*(F.col("text") if c == "text" else F.col("others")[places[c]].alias(c) for c in docs.columns))


def document_personal_data(spark, data_dir: str) -> DataFrame:
    """Counts and positions of the personal data in every document."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet"))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(spans, s -> s.kind = '{k}')) AS long)").alias(f"n_{k}") for k in KINDS),
        F.sha2(F.expr(joined.format("filter(spans, s -> s.kind <> 'term')")), 256).alias("base_sha256"),
        F.expr(joined.format("spans")).alias("spans"))

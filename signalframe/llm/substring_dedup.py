"""Removal of long word passages that an earlier document already has.

Every window of a fixed number of consecutive words gets a Rabin-Karp hash.
The hashes are counted in Spark; windows that also start in a document with a
smaller id merge into maximal intervals of words, which are cut out.

Hashes travel packed: one row holds all those of one Arrow batch that fall into
one range of hash values. A batch sends each hash once, for its smallest
document, and settles its other documents itself. So a passage that a third of
all documents share costs the task that counts it one entry for each batch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.storage import shuffle_parts, table
from signalframe.llm.words import Words, mix, slices, split_words, text_column, window_hashes

WINDOW_WORDS = 50
_PRIME, _STEP = 1_000_003, 618_033

_PACKED = "part int, settled boolean, base long, docs binary, hashes binary"
_PACKED_ARROW = pa.schema([("part", pa.int32()), ("settled", pa.bool_()), ("base", pa.int64()), ("docs", pa.binary()), ("hashes", pa.binary())])
_RESULT = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, end: long>>, text string"


def _part_of(hashes: np.ndarray, parts: int) -> np.ndarray:
    """Ranges of equal width: ascending hashes have ascending parts."""
    return ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _doc_part(docs: np.ndarray, parts: int) -> np.ndarray:
    return docs % _PRIME * _STEP % _PRIME % parts


def _doc_part_column(parts: int) -> Column:
    """The same in SQL. Multiplying first spreads ids that are multiples of a common number."""
    return F.expr(f"cast(pmod(doc_id, {_PRIME}) * {_STEP} % {_PRIME} % {parts} AS int)")


def _pack(rows: list, part: np.ndarray, settled: bool, docs: np.ndarray, hashes: np.ndarray) -> None:
    """Append a row for each run of equal parts. Documents are kept as distances
    from the smallest, in the narrowest integers that hold them."""
    cuts = np.flatnonzero(np.diff(part)) + 1
    for a, b in zip([0, *cuts], [*cuts, len(part)]):
        if b > a:
            base = int(docs[a:b].min())
            gap = (docs[a:b] - base).astype(np.uint64)
            gap = gap.astype(np.min_scalar_type(int(gap.max())))
            rows.append((int(part[a]), settled, base, gap.tobytes(), hashes[a:b].tobytes()))


def _unpack(packed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    docs, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for base, gap, own in zip(*(packed.column(c).to_pylist() for c in ("base", "docs", "hashes"))):
        hashes.append(np.frombuffer(own, np.uint64))
        docs.append(np.frombuffer(gap, f"u{len(gap) // len(hashes[-1])}").astype(np.int64) + base)
    return np.concatenate(docs), np.concatenate(hashes)


def _table(rows: list) -> pa.Table:
    return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), _PACKED_ARROW.types)], schema=_PACKED_ARROW) if rows else _PACKED_ARROW.empty_table()


def _first_owners(docs: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Entries in hash order, and which of them have the smallest document of their hash."""
    order = np.lexsort((docs, hashes))
    docs, hashes = docs[order], hashes[order]
    new = np.ones(len(docs), bool)
    new[1:] = hashes[1:] != hashes[:-1]
    smallest = docs[np.flatnonzero(new)][np.cumsum(new) - 1] if len(docs) else docs
    return docs, hashes, docs == smallest


def _settled_rows(docs: np.ndarray, hashes: np.ndarray, parts: int) -> list:
    """Pack windows that go, by the part of their document."""
    rows: list = []
    part = _doc_part(docs, parts)
    order = np.argsort(part, kind="stable")
    _pack(rows, part[order], True, docs[order], hashes[order])
    return rows


def _hash_windows(size: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
            for piece in slices(batch):
                words = split_words(piece.column("text"))
                own, start = window_hashes(words, size)
                hashes.append(own)
                docs.append(piece.column("doc_id").to_numpy()[words.text_of()[start]])
            docs, hashes, first = _first_owners(np.concatenate(docs), np.concatenate(hashes))
            rows = _settled_rows(docs[~first], hashes[~first], parts)
            docs, hashes = docs[first], hashes[first]
            once = np.ones(len(docs), bool)
            once[1:] = hashes[1:] != hashes[:-1]
            docs, hashes = docs[once], hashes[once]
            _pack(rows, _part_of(hashes, parts), False, docs, hashes)
            yield from _table(rows).to_batches()

    return run


def _settle(parts: int):
    def run(group: pa.Table) -> pa.Table:
        done = group.column("settled").to_numpy()
        docs, hashes, first = _first_owners(*_unpack(group.filter(pa.array(~done))))
        return pa.concat_tables([group.filter(pa.array(done)), _table(_settled_rows(docs[~first], hashes[~first], parts))])

    return run


def keep_words(words: Words, keep: np.ndarray) -> pa.Array:
    """Texts of the kept words, with one space between them."""
    kept = np.flatnonzero(keep)
    first = np.searchsorted(kept, words.first)
    follows = np.ones(len(kept), bool)
    follows[first[1:][np.diff(first) > 0] - 1] = False
    inside = np.zeros(len(words.data) + 1, np.int8)
    inside[words.start[kept]] += 1
    inside[words.end[kept]] -= 1
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    spaces = words.end[kept[follows]]
    data = words.data.copy()
    data[spaces] = 0x20
    inside[spaces] = True
    before = np.zeros(len(inside) + 1, np.int64)
    np.cumsum(inside, out=before[1:])
    return text_column(data[inside], before[words.offsets])


def _cut(size: int):
    def run(texts: pa.Table, gone: pa.Table) -> pa.Table:
        docs, hashes = _unpack(gone)
        # one value for a document and a hash, to look up all windows of a slice at once
        lost = np.unique(mix(docs.astype(np.uint64)) ^ hashes)
        out = []
        for batch in texts.to_batches():
            for piece in slices(batch):
                words = split_words(piece.column("text"))
                own, start = window_hashes(words, size)
                text_of = words.text_of()
                ids = piece.column("doc_id").to_numpy().astype(np.uint64)
                hit = np.isin(mix(ids)[text_of[start]] ^ own, lost)
                covered = np.zeros(len(text_of) + 1, np.int64)
                np.add.at(covered, start[hit], 1)
                np.add.at(covered, start[hit] + size, -1)
                covered = np.cumsum(covered)[:-1] > 0
                edge = np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))
                edge_text = np.ones(len(text_of) + 1, bool)
                edge_text[1:-1] = text_of[1:] != text_of[:-1]
                both = np.concatenate([[False], covered]) & np.concatenate([covered, [False]]) & edge_text
                begin = np.flatnonzero((edge > 0) | both)
                end = np.flatnonzero((edge < 0) | both)
                spans = np.searchsorted(begin, words.first)
                base = words.first[text_of[begin]]
                n_words = np.diff(words.first)
                removed = np.add.reduceat(np.append(covered, False).astype(np.int64), words.first[:-1]) * (n_words > 0)
                out.append(
                    pa.table({
                        "doc_id": piece.column("doc_id"),
                        "n_words": pa.array(n_words, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64()),
                        "removed": pa.ListArray.from_arrays(
                            pa.array(spans, pa.int32()),
                            pa.StructArray.from_arrays([pa.array(begin - base, pa.int64()), pa.array(end - base, pa.int64())], ["start", "end"]),
                        ),
                        "text": keep_words(words, ~covered),
                    })
                )
        return pa.concat_tables(out) if out else _EMPTY

    return run


_EMPTY = pa.schema([
    ("doc_id", pa.int64()),
    ("n_words", pa.int64()),
    ("n_removed", pa.int64()),
    ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("text", pa.string()),
]).empty_table()


def remove_repeated_passages(documents: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out each word covered by a window of ``window`` words whose sequence
    also starts in a document with a smaller id.

    Windows are judged on the input, not on what is left. Words are separated by
    ASCII white space. Returns doc_id, n_words, n_removed, the removed intervals
    of word numbers (end exclusive) and the text that stays, its words joined by
    single spaces. Null and empty texts have no words and return an empty text;
    texts shorter than the window stay whole; rows without an id are left out;
    rows that share an id count as one document.
    """
    parts = shuffle_parts(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    gone = texts.mapInArrow(_hash_windows(window, parts), _PACKED).groupBy("part").applyInArrow(_settle(parts), _PACKED)
    dealt = texts.withColumn("part", _doc_part_column(parts))
    return dealt.groupBy("part").cogroup(gone.groupBy("part")).applyInArrow(_cut(window), _RESULT)


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document has, cut from ``documents``."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "removed")

"""Token ids in compact binary files.

An id is written as its rank by frequency, in one to four bytes. The lengths
are kept apart, in control bytes of two bits for each id, so that NumPy decodes
a whole document with table lookups. A file holds documents in ascending order,
as Parquet rows with one column of control bytes and one of data bytes.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.pieces import read_model
from signalframe.llm.storage import shuffle_parts, stored, table
from signalframe.llm.words import Words, slices, split_words, word_hashes

VOCABULARY_FILE = "word_bpe_49k.json"
END_ID = 2
#: Text whose distinct words are looked up at once.
SLICE_BYTES = 2 << 20
#: Ids of known words that a task keeps. It then forgets all words, which changes no id.
KNOWN_IDS = 4_000_000

#: Stands between words that are encoded in one call, which is faster than a call for each.
MARK = "\x01"
WORDS_PER_CALL = 256

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True

#: Lengths of the four ids that a control byte stands for.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    lengths = 1 + (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = lengths - 1
    control = codes.reshape(-1, 4) @ np.array([1, 4, 16, 64], np.uint8)
    used = np.arange(4) < lengths[:, None]
    return control.astype(np.uint8).tobytes(), ranks.astype("<u4").view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that :func:`pack` wrote."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    ranks = np.zeros((count, 4), np.uint8)
    ranks[np.arange(4) < lengths[:, None]] = np.frombuffer(data, np.uint8)
    return ranks.view("<u4").ravel()


def word_tokenizer(vocabulary: bytes):
    """The tokenizer of a vocabulary whose tokens never reach across white space."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary.decode())
    text = " in\tthe  end, it's\nthe end "
    apart = [i for word in text.split() for i in tokenizer.encode(word, add_special_tokens=False).ids]
    if tokenizer.encode(text, add_special_tokens=False).ids != apart:
        raise ValueError("the tokens of this vocabulary hold white space, so words can't be encoded alone")
    return tokenizer


def token_starts(tokenizer) -> np.ndarray:
    """The ASCII marks that always begin a token behind a letter A-Z or a-z, as flags by byte.
    An apostrophe is none of them, as it may belong to the letters around it."""
    starts = np.zeros(256, bool)
    special = "\n".join(token.content for token in tokenizer.get_added_tokens_decoder().values())
    for mark in "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~":
        behind = any(a.isalpha() and b == mark for a, b in zip(special, special[1:]))
        if tokenizer.pre_tokenizer and not behind:
            starts[ord(mark)] = all(any(begin == 2 for _, (begin, _) in tokenizer.pre_tokenizer.pre_tokenize_str(f"ab{mark}{after}")) for after in ("", "c", "1", mark))
    return starts


def cut_words(words: Words, starts: np.ndarray) -> Words:
    """Cut words where a token starts anyway: "end" and "end." then share what is known of "end"."""
    at = 1 + np.flatnonzero(_LETTER[words.data[:-1]] & starts[words.data[1:]])
    begins = np.zeros(len(words.data), bool)
    begins[words.start] = True
    at = at[~begins[at]]
    start, end = (np.sort(np.append(edge, at), kind="stable") for edge in (words.start, words.end))
    return Words(words.data, words.offsets, start, end, np.searchsorted(start, words.offsets))


def encode_words(tokenizer, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all words in a row, and how many each word has."""
    mark = tokenizer.encode(MARK, add_special_tokens=False).ids
    if len(mark) == 1:
        calls = [f" {MARK} ".join([*texts[i : i + WORDS_PER_CALL], ""]) for i in range(0, len(texts), WORDS_PER_CALL)]
        ids = np.concatenate([np.zeros(0, np.int64), *(np.array(e.ids, np.int64) for e in tokenizer.encode_batch_fast(calls, add_special_tokens=False))])
        stop = np.flatnonzero(ids == mark[0])
        if len(stop) == len(texts):
            return np.delete(ids, stop), np.diff(stop, prepend=-1) - 1
    # a word holds the mark itself
    coded = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    size = np.fromiter(map(len, coded), np.int64, len(coded))
    return np.fromiter(chain.from_iterable(coded), np.int64, int(size.sum())), size


class KnownWords:
    """The ids of all words so far, by their hashes: those of word i are
    ``ids[start[i] : start[i] + size[i]]``."""

    def __init__(self, tokenizer, kind: np.dtype):
        self.tokenizer, self.kind = tokenizer, kind
        self.forget()

    def forget(self) -> None:
        self.hashes, self.start, self.size = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.kind)

    def places(self, words: Words) -> np.ndarray:
        """Where each word is in the table. Unknown ones are encoded, each once."""
        if len(self.ids) > KNOWN_IDS:
            self.forget()
        hashes, first, place = np.unique(word_hashes(words), return_index=True, return_inverse=True)
        new = ~np.isin(hashes, self.hashes, assume_unique=True)
        data = words.data.tobytes()
        texts = [data[a:b].decode() for a, b in zip(words.start[first[new]], words.end[first[new]])]
        ids, size = encode_words(self.tokenizer, texts)
        every = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(every, kind="stable")
        self.start = np.concatenate([self.start, len(self.ids) + np.cumsum(size) - size])[order]
        self.hashes, self.size = every[order], np.concatenate([self.size, size])[order]
        self.ids = np.concatenate([self.ids, ids.astype(self.kind)])
        return np.searchsorted(self.hashes, hashes)[place]


def _encode(vocabulary: bytes, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(vocabulary)
        kind = np.dtype("<u2" if max(tokenizer.get_vocab_size(), end_id) < 1 << 16 else "<u4")
        known, starts = KnownWords(tokenizer, kind), token_starts(tokenizer)
        for batch in batches:
            for piece in slices(batch, size=SLICE_BYTES):
                words = cut_words(split_words(piece.column("text")), starts)
                place = known.places(words)

                # the ids of each text's words by position, and the end id behind them
                count = known.size[place]
                ends = np.cumsum(count)
                at = np.repeat(known.start[place] - (ends - count), count) + np.arange(int(count.sum()))
                stop = np.append(0, ends)[words.first[1:]]
                every = np.insert(known.ids[at], stop, end_id).tobytes()
                stop = kind.itemsize * (stop + np.arange(1, len(stop) + 1))
                begin = np.append(0, stop[:-1])
                columns = [piece.column("doc_id"), pa.array((stop - begin) // kind.itemsize), pa.array([every[a:b] for a, b in zip(begin, stop)], pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    return run


def _raw_ids(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for count, ids in zip(batch.column("n_tokens").to_pylist(), batch.column("ids").to_pylist()):
        yield np.frombuffer(ids, f"<u{len(ids) // count}")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in batches:
        for ids in _raw_ids(batch):
            found = np.bincount(ids, minlength=len(total))
            found[: len(total)] += total
            total = found
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], ["id", "uses"])


def _write(ranks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, at = TaskContext.get().partitionId(), 0
        for batch in batches:
            coded = [pack(ranks[ids]) for ids in _raw_ids(batch)]
            counts = batch.column("n_tokens").to_numpy()
            before = at + np.cumsum(counts) - counts
            at += int(counts.sum())
            columns = [pa.array(np.full(len(counts), part), pa.int64()), batch.column("doc_id"), pa.array(before, pa.int64()), batch.column("n_tokens")]
            columns += [pa.array(c, pa.binary()) for c in (zip(*coded) if coded else ((), ()))]
            yield pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "before", "n_tokens", "control", "data"])

    return run


def _read(ids: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("control", "data", "n_tokens")))
            sums = [zlib.crc32(ids[unpack(*row)].tobytes()) for row in rows]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("doc_id"), batch.column("before"), batch.column("n_tokens"), pa.array(sums, pa.int64())], ["part", "doc_id", "before", "n_tokens", "ids_crc32"])

    return run


def ranked_ids(encoded: DataFrame) -> np.ndarray:
    """All ids in use, the most frequent first. At most the vocabulary's size."""
    counts = encoded.select("n_tokens", "ids").mapInArrow(_count_ids, "id long, uses long").groupBy("id").agg(F.sum("uses").alias("uses"))
    return np.array([r.id for r in counts.orderBy(F.desc("uses"), "id").collect()], "<u4")


def write_token_files(documents: DataFrame, vocabulary_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> tuple[DataFrame, np.ndarray]:
    """Encode whole texts, add ``end_id`` to each, and write the ids in
    ascending document order below the session's checkpoint folder.

    Returns the written files as a table, and the ids in order of rank that
    decode them. A null text is empty and has the end id only. Rows without a
    document id come first; rows that share one stay next to each other.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    vocabulary = read_model(vocabulary_path)
    word_tokenizer(vocabulary)
    encoded = stored(texts.mapInArrow(_encode(vocabulary, end_id), "doc_id long, n_tokens long, ids binary"), "token_ids", "zstd")
    by_rank = ranked_ids(encoded)
    ranks = np.zeros(int(by_rank.max(initial=0)) + 1, np.uint32)
    ranks[by_rank] = np.arange(len(by_rank))
    ordered = encoded.repartitionByRange(shuffle_parts(documents.sparkSession), "doc_id").sortWithinPartitions("doc_id", "ids")
    files = ordered.mapInArrow(_write(ranks), "part long, doc_id long, before long, n_tokens long, control binary, data binary")
    return stored(files, "token_files", "zstd"), by_rank


def read_token_files(files: DataFrame, by_rank: np.ndarray) -> DataFrame:
    """Decode written files: doc_id, start (ids of all documents before it),
    n_tokens and ids_crc32 (of the ids as little-endian 32-bit integers)."""
    parts = files.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # one row for each file part, so one task can sum them up
    begins = parts.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("begin"))
    read = files.mapInArrow(_read(by_rank), "part long, doc_id long, before long, n_tokens long, ids_crc32 long")
    return read.join(begins, "part").select("doc_id", (F.col("begin") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write ``documents`` as token files and read them back."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return read_token_files(*write_token_files(table(spark, data_dir, "documents"), path))

"""Removal of lines that an earlier line says already, exactly or nearly.

A set-similarity join of the lines' words: words are ordered by rarity, and two
lines can only be similar if they share two neighbouring words near the start of
this order (the prefix). Neighbours are shared by far fewer lines than single words,
which a large corpus uses everywhere. Length and place of the shared words rule out
further pairs; the others are confirmed on full word sets. Lines with equal sets are
compared once.

A line goes as soon as one earlier match is found. So it is first compared with
the earliest line of each of its prefix keys, which settles the copies of a
frequent line; only lines left over meet the others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.storage import stored, table
from signalframe.llm.words import Words, mix, slices, split_words, word_hashes

SIMILARITY_PERCENT = 90
#: Below this, similar lines need not have two neighbouring words in common.
LEAST_PERCENT = 75
#: Word frequencies are summed up in so many classes of hashes, whatever the size of the vocabulary.
#: Words of one class count as equally rare, which costs time and changes no result.
FREQUENCY_CLASSES = 1 << 21
#: Rows that a join needs are marked in so many classes of keys, 64 bits each, so that others are not
#: moved. Marks that keys share let some needless rows through, which the join leaves out.
MARK_CLASSES = 1 << 20

_LINE = ["doc_id", "line"]


def _lines_of(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The text of each word, and its line within the text."""
    breaks = np.flatnonzero(words.data == 0x0A)
    text_of = words.text_of()
    before_text = np.searchsorted(breaks, words.offsets[:-1])
    return text_of, np.searchsorted(breaks, words.start) - before_text[text_of]


def _class_of(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FREQUENCY_CLASSES)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(FREQUENCY_CLASSES, np.int64)
    for batch in batches:
        for piece in slices(batch):
            total += np.bincount(_class_of(word_hashes(split_words(piece.column("text")))), minlength=FREQUENCY_CLASSES)
    used = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["class", "uses"])


def _commonness(texts: DataFrame) -> np.ndarray:
    """How common the words of each class are, in steps of an eighth of a doubling."""
    counted = texts.select("text").mapInArrow(_count, "class long, uses long").groupBy("class").agg(F.sum("uses").alias("uses")).toArrow()
    steps = np.zeros(FREQUENCY_CLASSES, np.uint16)
    steps[counted.column("class").to_numpy()] = 8 * np.log2(counted.column("uses").to_numpy())
    return steps


def _line_sets(piece: pa.RecordBatch, commonness: np.ndarray):
    """Words of each line as sets in order of rarity: hashes, where each line
    begins, and the lines' texts and numbers."""
    words = split_words(piece.column("text"))
    hashes = word_hashes(words)
    text_of, line = _lines_of(words)
    place = text_of.astype(np.int64) << 32 | line
    order = np.lexsort((hashes, commonness[_class_of(hashes)], place))
    hashes, place = hashes[order], place[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (place[1:] != place[:-1])
    hashes, place = hashes[new], place[new]
    first = np.flatnonzero(np.diff(place, prepend=-1))
    return hashes, np.append(first, len(hashes)), place[first] >> 32, place[first] & 0xFFFFFFFF


def _prefix_sizes(size: np.ndarray, percent: int) -> np.ndarray:
    """How many pairs of neighbours to look at, from the rarest words on.

    Each word that only one of two lines has parts one pair of common neighbours
    at most, and moves the next one back if it is the line's own. The first pair
    left is thus no further back than twice the words that the line may have alone.
    Lines too short to be similar to any but their equals have none.
    """
    pairs = np.minimum(2 * (100 - percent) * size // 100 + 1, size - 1)
    return np.where((100 - percent) * size >= percent, pairs, 0)


def _describe(commonness: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, first, text_of, line = _line_sets(piece, commonness)
                if not len(line):
                    continue
                size = np.diff(first)
                prefix = _prefix_sizes(size, percent)
                start = np.flatnonzero(np.arange(len(hashes)) - np.repeat(first[:-1], size) < np.repeat(prefix, size))
                keys = mix(hashes[start]) + hashes[start + 1]
                columns = [
                    piece.column("doc_id").take(pa.array(text_of)),
                    pa.array(line, pa.int64()),
                    pa.array(size, pa.int64()),
                    pa.array(np.add.reduceat(hashes, first[:-1]).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(mix(hashes), first[:-1]).view(np.int64)),
                    pa.array(np.bitwise_xor.reduceat(np.uint64(1) << (hashes >> np.uint64(58)), first[:-1]).view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(prefix)), pa.int32()), pa.array(keys.view(np.int64))),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*_LINE, "size", "key", "key2", "bits", "prefix"])

    return run


def _marks(keys: DataFrame, key: str, number: str) -> np.ndarray:
    """Marks for pairs of a key and a number: bits of numbers, by class of key."""
    place = F.pmod(key, F.lit(MARK_CLASSES)).alias("class")
    marked = keys.groupBy(place).agg(F.expr(f"bit_or(shiftleft(1L, int({number} & 63)))").alias("bits")).toArrow()
    marks = np.zeros(MARK_CLASSES, np.uint64)
    marks[marked.column("class").to_numpy()] = marked.column("bits").to_numpy().view(np.uint64)
    return marks


def _has_mark(bits: np.ndarray, number: np.ndarray) -> np.ndarray:
    return (bits >> (number & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


def _marked_entries(marks: np.ndarray):
    """The prefix keys of lines that are marked, with their places in the line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            count = batch.column("prefix").value_lengths().to_numpy()
            keys = batch.column("prefix").flatten().to_numpy()
            own = np.repeat(np.arange(len(count)), count)
            at = np.arange(len(keys)) - np.repeat(np.cumsum(count) - count, count)
            pick = _has_mark(marks[keys % MARK_CLASSES], keys >> 20)
            rows = batch.select([*_LINE, "size", "bits"]).take(pa.array(own[pick]))
            yield rows.append_column("at", pa.array(at[pick].astype(np.int32))).append_column("word_pair", pa.array(keys[pick]))

    return run


def _sets_of(commonness: np.ndarray, marks: np.ndarray):
    """Word sets of marked lines. Texts are read where they lie, and only these sets are moved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = marks[batch.column("doc_id").to_numpy() % MARK_CLASSES]
            for piece in slices(batch.append_column("marks", pa.array(own)).filter(pa.array(own > 0))):
                hashes, first, text_of, line = _line_sets(piece, commonness)
                wanted = np.flatnonzero(_has_mark(piece.column("marks").to_numpy()[text_of], line))
                sets = [np.sort(hashes[first[i] : first[i + 1]]).tobytes() for i in wanted]
                yield pa.RecordBatch.from_arrays([piece.column("doc_id").take(pa.array(text_of[wanted])), pa.array(line[wanted], pa.int64()), pa.array(sets, pa.binary())], [*_LINE, "words"])

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for own, other in zip(batch.column("words").to_pylist(), batch.column("others").to_pylist()):
                x, y = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                common = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(_LINE).filter(pa.array(keep, pa.bool_()))

    return run


def _may_match(percent: int) -> Column:
    """Whether an earlier entry and a later one pass the filters of length and place."""
    both = F.col("size") + F.col("first.size")
    common = F.least("at", "first.at") + F.least(F.col("size") - F.col("at"), F.col("first.size") - F.col("first.at"))
    return (F.struct("first.doc_id", "first.line") < F.struct(*_LINE)) & (common * (100 + percent) >= percent * both)


def _few_apart(percent: int) -> Column:
    """Whether the bitmaps of two lines' words are near enough: each word that only one has flips one bit."""
    apart = F.bit_count(F.col("bits").bitwiseXOR(F.col("first_bits")))
    return apart * (100 + percent) <= (100 - percent) * (F.col("size") + F.col("first.size"))


def repeated_lines(documents: DataFrame, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Lines whose word set has ``percent`` % or more in common with an earlier line's.

    Lines end with a line feed and are numbered from 0; earlier means a smaller
    document id, or a smaller number in the same document. Lines are judged on
    the input, so one may go for its likeness to another that goes too. Lines
    without words stay, as do rows without an id. Returns doc_id, n_lines (those
    with words), n_removed and removed (their numbers, in order), for each id.
    """
    if percent < LEAST_PERCENT:
        raise ValueError(f"percent must be {LEAST_PERCENT} or more")
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    commonness = _commonness(texts)

    schema = "doc_id long, line long, size long, key long, key2 long, bits long, prefix array<long>"
    lines = stored(texts.mapInArrow(_describe(commonness, percent), schema), "lines")
    same = ["size", "key", "key2"]
    owners = lines.groupBy(*same).agg(F.min(F.struct(*_LINE)).alias("owner"), F.first("bits").alias("bits"), F.first("prefix").alias("prefix"))
    owners = stored(owners.select("owner.*", *same, "bits", "prefix"), "distinct_lines")
    entry = F.struct(*_LINE, "size", "at")
    entries = owners.select(*_LINE, F.col("size").cast("int").alias("size"), F.posexplode("prefix").alias("at", "word_pair"))
    heads = entries.groupBy("word_pair").agg(F.min(entry).alias("first"), F.max(entry).alias("last"), F.count("*").alias("uses"))
    heads = stored(heads.where("uses > 1"), "shared_word_pairs")
    often = heads.where("uses > 2").select("word_pair", "first")
    marked = owners.select(*_LINE, F.col("size").cast("int").alias("size"), "bits", "prefix").mapInArrow(
        _marked_entries(_marks(often, "word_pair", "shiftright(word_pair, 20)")), "doc_id long, line long, size int, bits long, at int, word_pair long"
    )
    busy = stored(marked.join(often, "word_pair").where(F.struct(*_LINE) != F.struct("first.doc_id", "first.line")), "busy_word_pairs")

    def similar(pairs: DataFrame) -> DataFrame:
        """Lines that are confirmed to be like an earlier one, among pairs of entries."""
        pairs = stored(pairs.where(_may_match(percent)).select(*_LINE, "first.doc_id", "first.line").toDF(*_LINE, "first_doc", "first_line").distinct(), "line_pairs")
        marks = _marks(pairs.select(*_LINE).union(pairs.select("first_doc", "first_line")), "doc_id", "line")
        sets = texts.mapInArrow(_sets_of(commonness, marks), "doc_id long, line long, words binary")
        sets = stored(sets.dropDuplicates(_LINE), "line_words")
        both = pairs.join(sets, _LINE).join(sets.toDF("first_doc", "first_line", "others"), ["first_doc", "first_line"])
        return stored(both.select(*_LINE, "words", "others").mapInArrow(_similar(percent), "doc_id long, line long").distinct(), "similar_lines")

    gone = similar(heads.where("uses = 2").select("last.*", "first").unionByName(busy.drop("word_pair", "bits")))
    earlier = busy.select("word_pair", entry.alias("first"), F.col("bits").alias("first_bits"))
    left = busy.drop("first").join(gone, _LINE, "left_anti")
    gone = gone.union(similar(left.join(earlier, "word_pair").where(_few_apart(percent))))

    judged = owners.join(gone.withColumn("matched", F.lit(True)), _LINE, "left").select(*same, F.struct(*_LINE).alias("owner"), F.coalesce("matched", F.lit(False)).alias("matched"))
    removed = F.when(F.col("matched") | (F.struct(*_LINE) != F.col("owner")), F.col("line"))
    found = lines.select(*_LINE, *same).join(judged, same).groupBy("doc_id").agg(F.count("*").alias("n_lines"), F.sort_array(F.collect_set(removed)).alias("removed"))
    every = texts.select("doc_id").distinct().join(found, "doc_id", "left")
    removed = F.coalesce("removed", F.array().cast("array<long>"))
    return every.select("doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"), F.size(removed).cast("long").alias("n_removed"), removed.alias("removed"))


def without_lines(text: Column, removed: Column) -> Column:
    """A text without the lines of the given numbers."""
    return F.when(F.size(removed) > 0, F.array_join(F.filter(F.split(text, "\n"), lambda line, i: ~F.array_contains(removed, i.cast("long"))), "\n")).otherwise(text)


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of ``documents`` that repeat an earlier one."""
    return repeated_lines(table(spark, data_dir, "documents"))

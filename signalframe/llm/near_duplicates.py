"""Groups of near-duplicate documents, by a chosen-path similarity join.

Each document is reduced to the least hashes of its word shingles. Independent
trees deal documents to nodes by chosen ones of these values. In small nodes all
pairs are compared. In a large node every document is compared with one of them,
the pivot; those like it are done there, the others branch again. A task follows
a node down to its last branch, unless the node has more documents than a task
should hold: then its next level is dealt to all tasks. Pairs that look alike are
confirmed on the full shingle sets, and links form components.

A document that is done in a node may have a link of its own there, with one that
the pivot isn't like. So the large nodes are searched a second time, between the
groups found: all pairs of a node are compared, and only in nodes too large for
that are documents left out, if they are known to be in the pivot's group.

Each sketch also has a parity bit for every part of the range of hashes. Two sets
differ in at least as many shingles as their bits do, so most pairs that look alike
but have no link are dropped where they meet. A large family of such documents thus
doesn't return all its pairs.

Documents with equal sets are one node from the start, and a dense group costs a
pivot and a comparison for each member, not all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.components import connected_components
from signalframe.llm.storage import shuffle_parts, stored, table
from signalframe.llm.words import LOWER_CASE, mix, slices, split_words, window_hashes, word_hashes

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
VALUES = 64
#: 64-bit words of parity bits, 16 * 64 in all.
PARITY_WORDS = 16
#: Values by which the trees deal documents first. A pair of 80 % similarity
#: shares none of them once in 2 * 10**8 times.
BRANCHES = 12
SMALL_NODE = 24
#: The same for the second search, which compares whole blocks of documents.
SMALL_NODE_BETWEEN = 4096
#: Documents of a node that one task holds, about 5 MB.
TASK_NODE = 20_000
#: Shares of equal values: from the first a pair is confirmed on full sets (three
#: standard errors below 80 %), from the second a document is done in a node.
CANDIDATE, DONE = 0.65, 0.75
#: The share from which a document of the pivot's group is done in the second search.
#: What it links with is then 65 % like the pivot at least, and so a candidate.
DONE_BETWEEN = 0.85
#: From this share on, a pair is almost surely a link.
SURE = 0.9
#: Documents of one group that a task compares at once with as many of another.
BLOCK = 256
#: Pairs whose parity bits are compared at once, about 8 MB.
PAIRS = 1 << 16

_FACTORS = mix(np.arange(1, VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending, and where each text's begin.
    A text with fewer words has one shingle of all; without words it has none."""
    words = split_words(texts, case=LOWER_CASE)
    own = word_hashes(words)
    hashes, start = window_hashes(words, size, own)
    text_of = words.text_of()[start]
    count = np.diff(words.first)
    for n in range(1, size):
        short = np.flatnonzero(count == n)
        if len(short):
            hashed, at = window_hashes(words, n, own)
            pick = np.isin(at, words.first[short])
            hashes, text_of = np.concatenate([hashes, hashed[pick]]), np.concatenate([text_of, words.text_of()[at[pick]]])
    order = np.lexsort((hashes, text_of))
    hashes, text_of = hashes[order], text_of[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text_of[1:] != text_of[:-1])
    hashes, text_of = hashes[new], text_of[new]
    return hashes, np.searchsorted(text_of, np.arange(len(count) + 1))


_SKETCH = np.dtype([("values", "<u4", VALUES), ("parity", "<u8", PARITY_WORDS), ("size", "<i8")])


def _parity(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each set, whether an odd number of its hashes falls into each of the equal
    parts of their range."""
    bits = np.zeros((len(first) - 1) * PARITY_WORDS, np.uint64)
    place = np.repeat(np.arange(len(first) - 1), np.diff(first)) * PARITY_WORDS + (hashes >> np.uint64(60)).astype(np.int64)
    np.bitwise_xor.at(bits, place, np.uint64(1) << (hashes >> np.uint64(54) & np.uint64(63)))
    return bits.reshape(-1, PARITY_WORDS)


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, first = shingle_sets(piece.column("text"), size)
                full = np.flatnonzero(np.diff(first))
                sketches = np.zeros(len(first) - 1, _SKETCH)
                sketches["parity"], sketches["size"] = _parity(hashes, first), np.diff(first)
                keys = np.zeros((len(first) - 1, 2), np.uint64)
                if len(full):
                    at = first[full]
                    for i, factor in enumerate(_FACTORS):
                        sketches["values"][full, i] = np.minimum.reduceat((hashes * factor) >> np.uint64(32), at)
                    keys[full, 0] = np.add.reduceat(hashes, at)
                    keys[full, 1] = np.bitwise_xor.reduceat(mix(hashes), at)
                columns = [piece.column("doc_id"), pa.array(np.diff(first), pa.int64()), pa.array(keys[:, 0].view(np.int64)), pa.array(keys[:, 1].view(np.int64))]
                columns.append(pa.array([v.tobytes() for v in sketches], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "key2", "sketch"])

    return run


def _sketches(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), _SKETCH)


def _values(column: pa.Array) -> np.ndarray:
    return _sketches(column)["values"]


def _may_link(x: np.ndarray, y: np.ndarray, sketches: np.ndarray, percent: int) -> np.ndarray:
    """Which pairs of sets can have ``percent`` % in common. Only pairs that surely haven't are ruled out."""
    may = np.zeros(len(x), bool)
    for start in range(0, len(x), PAIRS):
        a, b = (side[start : start + PAIRS] for side in (x, y))
        apart = np.bitwise_count(sketches["parity"][a] ^ sketches["parity"][b]).sum(axis=1, dtype=np.int64)
        may[start : start + PAIRS] = (100 + percent) * apart <= (100 - percent) * (sketches["size"][a] + sketches["size"][b])
    return may


def _next_value(node: np.ndarray) -> np.ndarray:
    """The value by which a node branches."""
    return (mix(node) % np.uint64(VALUES)).astype(np.int64)


def _next_values(node: np.ndarray) -> np.ndarray:
    """The two values by which a node branches in the second search. They are the
    same in three of four nodes: a pair of 80 % similarity then has one node in
    common at every level, on average."""
    first = _next_value(node)
    second = (first + 1 + (mix(~node) % np.uint64(VALUES - 1)).astype(np.int64)) % VALUES
    return np.stack([first, np.where(mix(node) >> np.uint64(62) == 0, second, first)], axis=1)


def _child(node: np.ndarray, chosen: np.ndarray, value: np.ndarray) -> np.ndarray:
    return mix(mix(node + chosen.astype(np.uint64)) ^ value.astype(np.uint64))


def _nodes(batch: pa.RecordBatch, parents: np.ndarray, chosen: np.ndarray) -> pa.RecordBatch:
    """Deal the documents to the nodes of their chosen values below their parents."""
    node = _child(parents, chosen, np.take_along_axis(_values(batch.column("sketch")), chosen, 1))
    doc = np.repeat(batch.column("doc").to_numpy(), chosen.shape[1])
    return pa.RecordBatch.from_arrays([pa.array(node.ravel().view(np.int64)), pa.array(doc)], ["node", "doc"])


def _plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chosen = np.tile(np.arange(BRANCHES), (batch.num_rows, 1))
        yield _nodes(batch, np.zeros((batch.num_rows, 1), np.uint64), chosen)


def _branch(between: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parents = batch.column("node").to_numpy().view(np.uint64)
            yield _nodes(batch, parents[:, None], _next_values(parents) if between else _next_value(parents)[:, None])

    return run


def _all_pairs(node: np.ndarray, doc: np.ndarray, row: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """The similar pairs within small nodes, whose documents follow each other."""
    values = sketches["values"]
    for step in range(1, SMALL_NODE):
        at = np.flatnonzero(node[step:] == node[:-step])
        if not len(at):
            break
        like = (values[row[at]] == values[row[at + step]]).mean(axis=1)
        at, like = at[like >= CANDIDATE], like[like >= CANDIDATE]
        may = _may_link(row[at], row[at + step], sketches, percent)
        yield from _alike(doc[row[at[may]]], doc[row[at[may] + step]], like[may])


def _alike(x: np.ndarray, y: np.ndarray, like: np.ndarray) -> Iterator[pa.RecordBatch]:
    pick = (like >= CANDIDATE) & (x != y)
    if pick.any():
        x, y = x[pick], y[pick]
        yield pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(like[pick])], ["a", "b", "alike"])


def _explore(node: np.ndarray, doc: np.ndarray, group: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Follow whole nodes down to their last branches, all of a level at once."""
    row, values = np.arange(len(node)), sketches["values"]
    while len(node):
        order = np.lexsort((mix(node ^ doc[row].view(np.uint64)), node))
        node, row = node[order], row[order]
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        size = np.diff(np.append(first, len(node)))
        small = np.repeat(size <= SMALL_NODE, size)
        yield from _all_pairs(node[small], doc, row[small], sketches, percent)

        pivot = np.repeat(first, size)[~small]
        at = np.flatnonzero(~small)
        like = (values[row[at]] == values[row[pivot]]).mean(axis=1)
        yield from _alike(doc[row[at]], doc[row[pivot]], like)
        at = at[(like < DONE) & (at != pivot)]
        node, row = node[at], row[at]
        chosen = _next_value(node)
        node = _child(node, chosen, values[row, chosen])


def _meet(doc: np.ndarray, group: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """A similar pair for each two groups that have one in a node."""
    columns = np.ascontiguousarray(sketches["values"].T)
    for start in range(0, len(doc), BLOCK):
        x, y = slice(start, start + BLOCK), slice(start, None)
        same = np.zeros((len(doc[x]), len(doc[y])), np.uint8)
        for own, other in zip(columns[:, x], columns[:, y]):
            same += own[:, None] == other
        at, to = np.nonzero((same >= CANDIDATE * VALUES) & (group[x, None] != group[y]))
        may = _may_link(at + start, to + start, sketches, percent)
        at, to = at[may], to[may]
        ends = np.sort(np.stack([group[x][at], group[y][to]]), axis=0)
        _, first = np.unique(ends, axis=1, return_index=True)
        at, to = at[first], to[first]
        yield from _alike(doc[x][at], doc[y][to], same[at, to] / VALUES)


def _explore_between(node: np.ndarray, doc: np.ndarray, group: np.ndarray, sketches: np.ndarray, percent: int) -> Iterator[pa.RecordBatch]:
    """Like :func:`_explore`, for pairs of different groups. All that look like a pivot are
    returned, as they stand for documents that are done."""
    row, values = np.arange(len(node)), sketches["values"]
    while len(row):
        order = np.lexsort((mix(node ^ doc[row].view(np.uint64)), node))
        node, row = node[order], row[order]
        first = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        size = np.diff(np.append(first, len(node)))
        left = [np.zeros(0, np.int64)]
        for start, count in zip(first, size):
            own = row[start : start + count]
            if count <= SMALL_NODE_BETWEEN:
                yield from _meet(doc[own], group[own], sketches[own], percent)
                continue
            like = (values[own] == values[own[0]]).mean(axis=1)
            apart = group[own] != group[own[0]]
            yield from _alike(doc[own[apart]], np.repeat(doc[own[0]], apart.sum()), like[apart])
            left.append(start + 1 + np.flatnonzero(apart[1:] | (like[1:] < DONE_BETWEEN)))
        at = np.concatenate(left)
        node, row = node[at], row[at]
        chosen = _next_values(node)
        twice = np.flatnonzero(chosen[:, 0] != chosen[:, 1])
        chosen = np.concatenate([chosen[:, 0], chosen[twice, 1]])
        node, row = np.append(node, node[twice]), np.append(row, row[twice])
        node = _child(node, chosen, values[row, chosen])


def _compare(explore, percent: int):
    """Similar pairs of the nodes in a partition, whose rows are sorted by node."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            node = batch.column("node").to_numpy()
            cut = int(np.searchsorted(node, node[-1]))
            if cut or (held and held[-1].column("node")[-1].as_py() != node[0]):
                yield from explore(*_columns([*held, batch.slice(0, cut)]), percent)
                held = []
            held.append(batch.slice(cut))
        if held:
            yield from explore(*_columns(held), percent)

    return run


def _columns(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows = pa.Table.from_batches(batches)
    return rows.column("node").to_numpy().view(np.uint64), rows.column("doc").to_numpy(), rows.column("group").to_numpy(), _sketches(rows.column("sketch"))


def _compare_pivots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        like = (_values(batch.column("sketch")) == _values(batch.column("pivot_sketch"))).mean(axis=1)
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("node", "doc", "pivot", "together")), pa.array(like)], ["node", "doc", "pivot", "together", "alike"])


def candidate_pairs(sketches: DataFrame, task_node: int = TASK_NODE, between: bool = False, percent: int = SIMILARITY_PERCENT) -> DataFrame:
    """Pairs (a, b, alike) of the rows (doc, group, sketch) that look similar, a < b.
    A pair that several trees find is repeated. With ``between``, only pairs of
    different groups count, one for each two groups in a node, and the nodes that
    the first search compared in full are left out."""
    parts = shuffle_parts(sketches.sparkSession)
    members = sketches.mapInArrow(_plant, "node long, doc long")
    explore, done, least = (_explore_between, DONE_BETWEEN, SMALL_NODE) if between else (_explore, DONE, 1)
    found = []
    while True:
        sizes = members.groupBy("node").agg(F.count("*").alias("size"), F.min(F.struct(F.xxhash64("node", "doc").alias("h"), "doc"))["doc"].alias("pivot")).where(F.col("size") > least)
        shared = stored(members.join(sizes, "node"), "tree_nodes")
        whole = shared.where(F.col("size") <= task_node).join(sketches, "doc").select("node", "doc", "group", "sketch")
        found.append(stored(whole.repartition(parts, "node").sortWithinPartitions("node").mapInArrow(_compare(explore, percent), "a long, b long, alike double"), "node_pairs"))
        large = shared.where(F.col("size") > task_node)
        if large.isEmpty():
            break
        pivots = large.where("doc = pivot").join(sketches, "doc").select("node", F.col("group").alias("pivot_group"), F.col("sketch").alias("pivot_sketch")).dropDuplicates(["node"])
        both = large.join(sketches, "doc").join(pivots, "node").select("node", "doc", "pivot", (F.col("group") == F.col("pivot_group")).alias("together"), "sketch", "pivot_sketch")
        judged = stored(both.mapInArrow(_compare_pivots, "node long, doc long, pivot long, together boolean, alike double").where("doc <> pivot"), "pivot_pairs")
        counts = ~F.col("together") if between else F.lit(True)
        found.append(judged.where((F.col("alike") >= CANDIDATE) & counts).select(F.least("doc", "pivot").alias("a"), F.greatest("doc", "pivot").alias("b"), "alike"))
        left = judged.where((F.col("alike") < done) | ~F.col("together"))
        members = stored(left.join(sketches, "doc").select("node", "doc", "sketch").mapInArrow(_branch(between), "node long, doc long").distinct(), "tree_branches")
        least = 1
    return reduce(DataFrame.union, found)


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, first = shingle_sets(piece.column("text"), size)
                sets = [hashes[i:j].tobytes() for i, j in zip(first, first[1:])]
                yield pa.RecordBatch.from_arrays([piece.column("doc"), pa.array(sets, pa.binary())], ["doc", "shingles"])

    return run


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for own, other in zip(batch.column("shingles").to_pylist(), batch.column("others").to_pylist()):
                x, y = np.frombuffer(own, np.uint64), np.frombuffer(other, np.uint64)
                common = int(np.count_nonzero(y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x))
                linked.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are similar enough. Pairs go by their larger id
    first, as a pivot with many partners is the other one more often than not."""
    first = pairs.select("a", "b").join(sets.withColumnRenamed("doc", "b"), "b")
    other = sets.select(F.col("doc").alias("a"), F.col("shingles").alias("others"))
    return stored(first.join(other, "a").select("a", "b", "shingles", "others").mapInArrow(_confirm(percent), "a long, b long"), "links_confirmed")


def _compare_blocks(percent: int):
    def run(key, asking: pa.Table, members: pa.Table) -> pa.Table:
        own = [np.frombuffer(x, np.uint64) for x in members.column("shingles").to_pylist()]
        found = []
        if own:
            first = np.cumsum([0, *map(len, own)])[:-1]
            every, sizes = np.concatenate(own), np.array([*map(len, own)])
            for home, shingles in zip(asking.column("home").to_pylist(), asking.column("shingles").to_pylist()):
                x = np.frombuffer(shingles, np.uint64)
                common = np.add.reduceat((x[np.minimum(np.searchsorted(x, every), len(x) - 1)] == every).astype(np.int64), first)
                if np.any(100 * common >= percent * (len(x) + sizes - common)):
                    found.append(home)
        found = list(set(found))
        return pa.table({"a": pa.array(found, pa.int64()), "b": pa.array([key[0].as_py()] * len(found), pa.int64())})

    return run


def _links_between(pairs: DataFrame, sets: DataFrame, names: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) between whole groups. Groups are compared where a pair of their
    members looks similar: the documents of the smaller one with all of the larger,
    in blocks. Only their sets are read."""
    members = sets.select("doc").join(names.withColumnRenamed("node", "doc"), "doc", "left").select("doc", F.coalesce("component", "doc").alias("group"))
    members = stored(members, "group_members")
    sizes = members.groupBy("group").agg(F.count("*").alias("size"))
    place = members.join(sizes, "group").select("doc", F.struct("size", "group").alias("place"))
    ends = pairs.select("a", "b").join(place.toDF("a", "x"), "a").join(place.toDF("b", "y"), "b")
    near = stored(ends.where("x <> y").select(F.least("x", "y")["group"].alias("group"), F.greatest("x", "y").alias("larger")).distinct(), "groups_apart")
    met = near.select(F.explode(F.array("group", "larger.group")).alias("group")).distinct()
    grouped = stored(sets.join(members.join(met, "group"), "doc").select("doc", "shingles", "group", F.col("group").alias("home")), "grouped_sets")

    asking = near.join(grouped, "group").select(F.col("larger.group").alias("group"), "doc", "shingles", "home")
    blocks = near.join(sizes, "group").groupBy(F.col("larger.group").alias("group")).agg(F.ceil(F.sum("size") / BLOCK).alias("asking_blocks"), F.ceil(F.max("larger.size") / BLOCK).alias("blocks"))

    def dealt(df: DataFrame, own: str, its_blocks: str, other: str, others: str) -> DataFrame:
        spread = df.join(blocks, "group").withColumn(own, F.pmod(F.xxhash64("doc"), its_blocks))
        return spread.select("group", "home", "shingles", own, F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias(other)).groupBy("group", "x", "y")

    groups = dealt(asking, "x", "asking_blocks", "y", "blocks").cogroup(dealt(grouped.select(*[F.col(c).alias(c) for c in grouped.columns]), "y", "blocks", "x", "asking_blocks"))
    return stored(groups.applyInArrow(_compare_blocks(percent), "a long, b long"), "links_between")


def _joined(names: DataFrame, links: DataFrame) -> DataFrame:
    """The groups of ``names`` (node, component) after links between them."""
    joined = connected_components(links)
    return names.join(joined.toDF("component", "whole"), "component", "left").select("node", F.coalesce("whole", "component").alias("component")).union(joined).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text", task_node: int = TASK_NODE) -> DataFrame:
    """Group documents whose shingle sets have ``percent`` % or more in common.

    A set holds the distinct runs of ``shingle_words`` words, A-Z equal to a-z; a
    shorter text is one shingle. Returns doc_id, n_shingles, component_id (the
    smallest id reachable over links, the document's own included) and kept (it
    is that document). Texts without words link with nothing. Rows without an id
    are left out; rows that share one count as linked.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    sketched = stored(texts.mapInArrow(_sketch(shingle_words), "doc_id long, n_shingles long, key long, key2 long, sketch binary"), "sketches")
    same = ["n_shingles", "key", "key2"]
    owner = F.min(F.struct(F.col("doc_id").alias("doc"), "sketch")).alias("owner")
    owners = stored(sketched.where("n_shingles > 0").groupBy(*same).agg(owner).select(*same, "owner.*"), "set_owners")
    pairs = candidate_pairs(owners.select("doc", F.lit(0).cast("long").alias("group"), "sketch"), task_node, percent=percent)

    # one partner of each document settles most groups: the first of those that are surely like it, or else the most similar
    best = stored(pairs.groupBy("b").agg(F.max_by("a", F.struct(F.least("alike", F.lit(SURE)), -F.col("a"))).alias("a")), "best_pairs")
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct()

    def sets_of(docs: DataFrame) -> DataFrame:
        wanted = texts.withColumnRenamed("doc_id", "doc").join(docs, "doc", "left_semi").groupBy("doc").agg(F.max("text").alias("text"))
        return stored(wanted.mapInArrow(_full_sets(shingle_words), "doc long, shingles binary"), "shingle_sets")

    sets = sets_of(needed)
    links = _links(best, sets, percent)

    names = stored(connected_components(links), "first_components")
    names = stored(_joined(names, _links_between(pairs, sets, names, percent)), "first_groups")

    grouped = owners.select("doc", "sketch").join(names.withColumnRenamed("node", "doc"), "doc", "left").select("doc", F.coalesce("component", "doc").alias("group"), "sketch")
    pairs = candidate_pairs(stored(grouped, "grouped_sketches"), task_node, between=True, percent=percent)
    if not pairs.isEmpty():
        more = pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct().join(sets, "doc", "left_anti")
        names = _joined(names, _links_between(pairs, sets.union(sets_of(more)), names, percent))

    named = owners.join(names.withColumnRenamed("node", "doc"), "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    result = sketched.drop("sketch").join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return result.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, on shingles of four words."""
    return near_duplicates(table(spark, data_dir, "documents"), shingle_words=4)

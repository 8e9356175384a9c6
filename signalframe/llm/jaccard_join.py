"""Documents linked by very similar sets of word shingles, by a join that filters
candidates under several global orders.

If two sets are similar enough, they share one of their first few shingles under
any fixed order of all shingles. Here one order puts rare shingles first, and two
more are random. Documents become candidates through a shared shingle in the rare
order, and their full sets are compared only if their first shingles under both
random orders agree well enough, too.

Many edited copies of one text share all their shingles. So each document first
meets the leader of its rare shingles, and those like it form a family. Members
that link with their leader need no further comparison with each other. The others
are compared with the whole family, block by block, and families with each other
only where candidates call for it. A comparison returns no more links than it has
documents, however many of them are alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.components import connected_components
from signalframe.llm.near_duplicates import shingle_sets
from signalframe.llm.storage import sent_if_small, stored, table
from signalframe.llm.words import mix, slices

SHINGLE_WORDS = 3
SIMILARITY_PERCENT = 90
#: From this similarity with its leader on, a document belongs to the leader's family.
FAMILY_PERCENT = 60
#: Shingles are counted together in so many buckets. More of them tell rare shingles
#: of a larger corpus apart; results are the same with any number.
BUCKETS = 1 << 20
CHUNK = 4096
#: Documents on each side of a comparison.
BLOCK = 256
#: Shingles that a comparison counts at once.
COLUMNS = 4096

_SETS = "doc_id long, n_shingles long, key long, key2 long, rare array<long>, second array<int>, third array<int>"


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS)).astype(np.int64)


def _count_buckets(size: int):
    """Counts of a task's shingles, in rows of ``CHUNK`` buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for piece in slices(batch):
                hashes, _ = shingle_sets(piece.column("text"), size)
                counts += np.bincount(_bucket(hashes), minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS // CHUNK)), pa.array(list(counts.reshape(-1, CHUNK)))], ["chunk", "uses"])

    return run


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, total = None, np.zeros(CHUNK, np.int64)
    for batch in batches:
        chunk = batch.column("chunk")[:1]
        total += batch.column("uses").flatten().to_numpy().reshape(-1, CHUNK).sum(axis=0)
    yield pa.RecordBatch.from_arrays([chunk, pa.array([total])], ["chunk", "uses"])


def rarity(texts: DataFrame, size: int) -> np.ndarray:
    """How frequent the shingles of each bucket are in all texts, in steps of a quarter power of two."""
    schema = "chunk long, uses array<long>"
    rows = texts.select("text").mapInArrow(_count_buckets(size), schema).groupBy("chunk").applyInArrow(_add_counts, schema).toArrow()
    counts = np.ones(BUCKETS, np.int64)
    for chunk, uses in zip(rows.column("chunk").to_pylist(), rows.column("uses")):
        counts[chunk * CHUNK : (chunk + 1) * CHUNK] = np.maximum(uses.values.to_numpy(), 1)
    return np.minimum(4 * np.log2(counts), 255).astype(np.uint8)


def _first(order: np.ndarray, owner: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Where the first ``length`` shingles of each set are, by ``order``."""
    ranked = np.lexsort((order, owner))
    place = np.arange(len(order)) - first[owner]
    return ranked[place < length[owner]]


def _prefixes(size: int, percent: int, steps: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, first = shingle_sets(piece.column("text"), size)
                count = np.diff(first)
                owner = np.repeat(np.arange(len(count)), count)
                keys = np.zeros((2, len(count)), np.uint64)
                full = np.flatnonzero(count)
                if len(full):
                    keys[0, full] = np.add.reduceat(hashes, first[full])
                    keys[1, full] = np.bitwise_xor.reduceat(mix(hashes), first[full])
                length = np.where(count > 0, count - (percent * count + 99) // 100 + 1, 0)
                offsets = pa.array(np.append(0, np.cumsum(length)), pa.int32())
                frequent_last = steps[_bucket(hashes)].astype(np.uint64) << np.uint64(56) | hashes >> np.uint64(8)
                values = [hashes[_first(frequent_last, owner, first, length)].view(np.int64)]
                for order in (mix(hashes), mix(~hashes)):
                    values.append((order[_first(order, owner, first, length)] >> np.uint64(33)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(offsets, pa.array(v)) for v in values]
                columns = [piece.column("doc_id"), pa.array(count, pa.int64()), *(pa.array(k.view(np.int64)) for k in keys), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "key", "key2", "rare", "second", "third"])

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices(batch):
                hashes, first = shingle_sets(piece.column("text"), size)
                sets = pa.LargeListArray.from_arrays(pa.array(first, pa.int64()), pa.array(hashes.view(np.int64)))
                yield pa.RecordBatch.from_arrays([piece.column("doc"), sets.cast(pa.list_(pa.int64()))], ["doc", "shingles"])

    return run


def _common(x: pa.ChunkedArray, y: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many shingles each two sets of both sides share, and the sizes of all sets."""
    sides = []
    for column in (x.combine_chunks(), y.combine_chunks()):
        size = np.diff(column.offsets.to_numpy())
        sides.append((column.flatten().to_numpy(), np.repeat(np.arange(len(size)), size), size))
    shared = np.intersect1d(sides[0][0], sides[1][0])
    common = np.zeros((len(x), len(y)), np.float32)
    places = []
    for hashes, owner, _ in sides:
        at = np.searchsorted(shared, hashes)
        held = at < len(shared)
        held[held] = shared[at[held]] == hashes[held]
        order = np.argsort(at[held])
        places.append((at[held][order], owner[held][order]))
    for start in range(0, len(shared), COLUMNS):
        marks = []
        for (at, owner), rows in zip(places, common.shape):
            own = slice(*np.searchsorted(at, [start, start + COLUMNS]))
            marks.append(np.zeros((rows, min(COLUMNS, len(shared) - start)), np.float32))
            marks[-1][owner[own], at[own] - start] = 1
        common += marks[0] @ marks[1].T
    return common.astype(np.int64), sides[0][2], sides[1][2]


def _compare(percent: int):
    """Similar pairs of both sides that connect all documents which any similar pairs connect."""

    def run(key, x: pa.Table, y: pa.Table) -> pa.Table:
        found = []
        if len(x) and len(y):
            common, n_x, n_y = _common(x.column("shingles"), y.column("shingles"))
            union = n_x[:, None] + n_y - common
            x_ids, y_ids = x.column("doc").to_numpy(), y.column("doc").to_numpy()
            similar = (100 * common >= percent * union) & (x_ids[:, None] != y_ids)
            group = np.arange(len(y_ids))
            for i in np.flatnonzero(similar.any(axis=1)):
                to = np.flatnonzero(similar[i])
                groups, at = np.unique(group[to], return_index=True)
                group[np.isin(group, groups)] = groups[0]
                found += [(x_ids[i], y_ids[j], 100 * common[i, j] // union[i, j]) for j in to[at]]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*found) if found else ((), (), ()))], names=["a", "b", "alike"])

    return run


def compare_sides(meetings: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Similar pairs (a, b, alike) between the two sides of each meeting; alike is in percent.

    ``meetings`` has the columns meeting, side (0 or 1) and doc. Sides are cut into
    blocks by document, and each two blocks are a group of bounded size."""
    sizes = meetings.groupBy("meeting").agg(*(F.ceil(F.count_if(F.col("side") == i) / BLOCK).alias(f"blocks{i}") for i in (0, 1))).where("blocks0 > 0 AND blocks1 > 0")
    dealt = stored(meetings.join(sizes, "meeting"), "meetings")

    def side(own: int, x: str, y: str) -> DataFrame:
        block = F.pmod(F.xxhash64("doc"), F.col(f"blocks{own}")).alias(x)
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"blocks{1 - own}") - 1)).alias(y)
        return sets.join(sent_if_small(dealt.where(F.col("side") == own)), "doc").select(F.col("meeting").alias("meeting"), F.col("doc").alias("doc"), F.col("shingles").alias("shingles"), block, others)

    groups = [side(*names).groupBy("meeting", "x", "y") for names in ((0, "x", "y"), (1, "y", "x"))]
    return stored(groups[0].cogroup(groups[1]).applyInArrow(_compare(percent), "a long, b long, alike long"), "similar_pairs")


def _with_room(pairs: DataFrame, percent: int, x: str, y: str) -> DataFrame:
    """The pairs whose first shingles under both random orders leave room for a link.

    Up to the end of the shorter list all shingles of both sets are known. Those that
    only one of them has may not be more than a link allows. Pairs without lists stay."""
    orders = ("second", "third")
    for order in orders:
        lists = [F.col(f"{order}_{side}") for side in (x, y)]
        pairs = pairs.withColumns({f"{order}_end": F.least(*map(F.array_max, lists)), f"{order}_common": F.size(F.array_intersect(*lists))})
    least = F.ceil(percent * (F.col(f"n_{x}") + F.col(f"n_{y}")) / (100 + percent))
    for order in orders:
        for side in (x, y):
            known = F.size(F.array_distinct(F.filter(f"{order}_{side}", lambda v: v <= F.col(f"{order}_end"))))
            pairs = pairs.where(F.coalesce(known - F.col(f"{order}_common") <= F.col(f"n_{side}") - least, F.lit(True)))
    return pairs


def _enough(percent: int, left: Column, sizes: Column) -> Column:
    """Whether ``left`` common shingles could make two sets of these total ``sizes`` similar."""
    return (100 + percent) * left >= percent * sizes


def _families_apart(shared: DataFrame, placed: DataFrame, prefixes: DataFrame, percent: int) -> DataFrame:
    """Pairs (p, q) of families that share first shingles under all orders, and that no
    links join yet. Only families of one document have lists for the random orders."""
    by_family = shared.join(sent_if_small(placed), "doc").groupBy("token", "family").agg(F.max(F.col("n") - F.col("at")).alias("left"), F.min("n").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
    p, q = (by_family.select("token", *(F.col(c).alias(f"{c}_{side}") for c in by_family.columns[1:])) for side in "pq")
    apart = ~((F.col("low_p") == F.col("high_p")) & (F.col("low_q") == F.col("high_q")) & (F.col("low_p") == F.col("low_q")))
    could = _enough(percent, F.least("left_p", "left_q"), F.col("n_p") + F.col("n_q"))
    met = p.join(q, "token").where((F.col("family_p") < F.col("family_q")) & apart & could).select("family_p", "family_q").distinct()
    met = stored(met, "families_met")
    asked = met.select(F.explode(F.array("family_p", "family_q")).alias("family")).distinct()
    alone = F.count("*") == 1
    single = stored(placed.join(asked, "family").groupBy("family").agg(F.min("doc").alias("doc"), alone.alias("alone")).where("alone").select("family", "doc"), "single_documents")
    families = prefixes.join(sent_if_small(single), "doc").groupBy("family").agg(*(F.when(alone, F.first(c)).alias(c) for c in ("n", "second", "third")))
    for side in "pq":
        met = met.join(families.select(*(F.col(c).alias(f"{c}_{side}") for c in families.columns)), f"family_{side}", "left")
    return stored(_with_room(met, percent, "p", "q").select(F.col("family_p").alias("p"), F.col("family_q").alias("q")), "families_apart")


def family_meetings(apart: DataFrame, placed: DataFrame) -> DataFrame:
    """Meetings in which all documents of the families p and q of each pair are compared.

    The larger family of a pair is the host. It meets all its guests at once, so that its
    documents are listed once, however many families it is paired with."""
    sizes = placed.groupBy("family").agg(F.count("*").alias("size"))
    p, q = (sizes.select(F.col("family").alias(side), F.struct("size", "family").alias(f"{side}_end")) for side in "pq")
    paired = apart.join(p, "p").join(q, "q").select(F.greatest("p_end", "q_end")["family"].alias("host"), F.least("p_end", "q_end")["family"].alias("guest"))
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("host").alias("family")), F.struct(F.lit(1).alias("side"), F.col("guest").alias("family")))
    ends = paired.select(F.col("host").alias("meeting"), F.explode(sides).alias("end")).select("meeting", "end.*").distinct()
    return stored(ends.join(placed, "family").select("meeting", "side", "doc"), "family_meetings")


def similar_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = SIMILARITY_PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents whose shingle sets have ``percent`` % or more in common.

    A set holds the distinct runs of ``shingle_words`` words, A-Z equal to a-z; a
    shorter text is one shingle. Returns doc_id, n_shingles and component_id, the
    smallest id reachable over links, the document's own included. Texts without
    words link with nothing. Rows without an id are left out; of rows that share one,
    each is grouped by its own text.
    """
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).where("doc_id IS NOT NULL")
    every = stored(texts.mapInArrow(_prefixes(shingle_words, percent, rarity(texts, shingle_words)), _SETS), "set_prefixes")
    same = ["n_shingles", "key", "key2"]
    first = F.min_by(F.struct(F.col("doc_id").alias("doc"), "rare"), "doc_id").alias("first")
    owners = stored(every.where("n_shingles > 0").groupBy(*same).agg(first).select(*same, "first.*"), "set_owners")
    tokens = owners.select("doc", F.col("n_shingles").alias("n"), F.posexplode("rare").alias("at", "token"))
    frequent = tokens.groupBy("token").agg(F.count("*").alias("size")).where("size > 1").select("token")
    shared = stored(tokens.join(frequent, "token"), "shared_shingles")
    leaders = shared.groupBy("token").agg(F.min(F.struct("at", "doc", "n")).alias("first")).select("token", F.col("first.doc").alias("leader"), F.col("first.n").alias("size"))
    fits = 100 * F.least("n", "size") >= percent * F.greatest("n", "size")
    votes = shared.join(leaders, "token").where(fits).groupBy("doc", "leader").count()
    chosen = stored(votes.groupBy("doc").agg(F.max(F.struct("count", -F.col("leader"), "leader"))["leader"].alias("leader")), "chosen_leaders")

    prefixes = every.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "second", "third")
    asked = chosen.where("doc <> leader").select(F.explode(F.array("doc", "leader")).alias("doc")).distinct()
    asked = stored(prefixes.join(sent_if_small(stored(asked, "asked_documents")), "doc", "left_semi"), "asked_prefixes")
    x, y = (asked.toDF(end, *(f"{c}_{end}" for c in asked.columns[1:])) for end in ("doc", "leader"))
    followers = stored(_with_room(chosen.where("doc <> leader").join(x, "doc").join(y, "leader"), percent, "doc", "leader").select("doc", "leader").distinct(), "followers")

    def sets_of(docs: DataFrame) -> DataFrame:
        wanted = texts.withColumnRenamed("doc_id", "doc").join(sent_if_small(stored(docs, "wanted_documents")), "doc", "left_semi")
        return stored(wanted.mapInArrow(_full_sets(shingle_words), "doc long, shingles array<long>"), "shingle_sets")

    sets = sets_of(followers.select(F.explode(F.array("doc", "leader")).alias("doc")).distinct())
    both = followers.select(F.col("leader").alias("meeting"), F.lit(0).alias("side"), "doc")
    heads = followers.select(F.col("leader").alias("meeting"), F.lit(1).alias("side"), F.col("leader").alias("doc")).distinct()
    near = compare_sides(both.union(heads), sets, FAMILY_PERCENT)
    links = near.where(F.col("alike") >= percent)

    rest = near.where(F.col("alike") < percent)
    members = near.select(F.col("b").alias("meeting"), "a").union(near.select("b", "b").distinct()).join(rest.select(F.col("b").alias("meeting")).distinct(), "meeting", "left_semi")
    inside = rest.select(F.col("b").alias("meeting"), F.lit(0).alias("side"), F.col("a").alias("doc")).union(members.select("meeting", F.lit(1), "a"))
    links = stored(links.select("a", "b").union(compare_sides(inside, sets, percent).select("a", "b")), "family_links")

    names = stored(connected_components(links).toDF("doc", "component"), "family_components")
    homes = near.select(F.col("a").alias("doc"), F.col("b").alias("family"))
    placed = stored(shared.select("doc").distinct().join(homes, "doc", "left").join(names, "doc", "left").select("doc", F.coalesce("family", "doc").alias("family"), F.coalesce("component", "doc").alias("component")), "placed_documents")
    apart = _families_apart(shared, placed, prefixes, percent)

    meetings = family_meetings(apart, placed)
    more = sets_of(meetings.select("doc").distinct().join(sets, "doc", "left_anti"))
    between = compare_sides(meetings, sets.union(more), percent)
    names = connected_components(links.union(between.select("a", "b")))

    named = owners.drop("rare").join(names.withColumnRenamed("node", "doc"), "doc", "left").select(*same, F.coalesce("component", "doc").alias("component_id"))
    return every.select("doc_id", *same).join(named, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def joined_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents of ``documents`` that are 90 % alike, on shingles of three words."""
    return similar_documents(table(spark, data_dir, "documents"))

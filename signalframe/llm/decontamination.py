"""Finding benchmark passages in documents with a positional inverted index.

The index has a posting (term, document, position) for each occurrence in the
documents of a word that the benchmark has. A window of benchmark words is
looked up from its two rarest terms: their postings, each moved by the word's
place in the item, meet where item and document line up. Only there are the
postings of the other words compared.

Edited passages are found by proximity: all words of a window but one, in any
order, within a bounded span of positions. Two of the window's three rarest words
are then among them, so places where two such words are close are looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalframe.llm.storage import stored, table

WINDOW_WORDS = 10
#: Words of a window that a proximity match may lack.
MISSING_WORDS = 1
#: Positions of a document that are joined together when close words are looked for.
TILE = 1024

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words, counted without changing the case of a text first.
_ANY_CASE_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words in order. A separator at either end leaves an empty word there."""
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.split(F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER)), _BETWEEN_WORDS)


def _windows(items: DataFrame, uses: DataFrame, window: int) -> DataFrame:
    """The words of each window, with their number of uses in the documents."""
    counted = items.join(uses, "term", "left").groupBy("item").agg(F.sort_array(F.collect_list(F.struct("at", F.coalesce("uses", F.lit(0)).alias("uses"), "term"))).alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    return counted.select("item", F.explode(starts).alias("start"), "words").select("item", F.slice("words", F.col("start"), F.lit(window)).alias("own"))


def _lookups(windows: DataFrame) -> DataFrame:
    """For each window whose words all occur, the places of its two rarest."""
    rarest = F.sort_array(F.transform("own", lambda w: F.struct(w["uses"], w["at"], w["term"])))
    pairs = windows.select("item", rarest[0].alias("a"), F.coalesce(F.get(rarest, F.lit(1)), rarest[0]).alias("b")).where("a.uses > 0")
    return pairs.select("item", F.col("a.term").alias("term"), F.col("a.at").alias("at"), F.col("b.term").alias("next_term"), F.col("b.at").alias("next_at")).distinct()


def _tiles(span: int) -> Column:
    """The tiles that hold the positions closer than ``span``."""
    ends = [F.floor((F.col("position") + by) / TILE) for by in (-span, span)]
    return F.explode(F.array_distinct(F.array(*ends))).alias("tile")


def _near_passages(windows: DataFrame, index: DataFrame, window: int, missing: int) -> DataFrame:
    """Stretches (id, version, item, start, end) of proximity matches, joined where they overlap."""
    span = window + window // 2
    place = ["item", "id", "version"]
    terms = F.array_distinct(F.transform("own", lambda w: w["term"]))
    rarest = F.slice(F.array_distinct(F.sort_array(F.transform("own", lambda w: F.struct(w["uses"], w["term"])))), 1, missing + 2)
    asked = stored(windows.select("item", terms.alias("terms"), rarest.alias("rarest")).where(F.size("terms") >= max(missing + 2, window // 2)).distinct(), "benchmark_windows")
    both = [F.struct(F.col("rarest")[i].alias("a"), F.col("rarest")[j].alias("b")) for i in range(missing + 2) for j in range(i + 1, missing + 2)]
    pairs = stored(asked.select("item", F.explode(F.array(*both)).alias("pair")).where("pair.a.uses > 0").select("item", F.col("pair.a.term").alias("term"), F.col("pair.b.term").alias("other")).distinct(), "rare_pairs")

    tiled = index.withColumn("tile", F.floor(F.col("position") / TILE))
    others = tiled.join(F.broadcast(pairs.select(F.col("other").alias("term")).distinct()), "term", "left_semi").withColumnsRenamed({"term": "other", "position": "at"})
    first = index.join(F.broadcast(pairs), "term").select(*place, "position", "other", _tiles(span))
    close = F.abs(F.col("at") - F.col("position")) < span
    candidates = stored(first.join(others, ["id", "version", "other", "tile"]).where(close).select(*place, "position").distinct(), "close_words")

    around = candidates.select(*place, "position", _tiles(span)).join(tiled.withColumnRenamed("position", "at"), ["id", "version", "tile"]).where(close)
    around = around.groupBy(*place, "position").agg(F.array_sort(F.collect_set(F.struct("at", "term"))).alias("near"))

    def enough(words: Column) -> Column:
        return F.size(F.array_intersect("terms", F.transform(words, lambda w: w["term"]))) >= F.size("terms") - missing

    met = around.join(F.broadcast(asked.select("item", "terms")), "item").where(enough(F.col("near")))
    met = met.withColumn("near", F.filter("near", lambda w: F.array_contains("terms", w["term"])))
    stretch = F.transform("near", lambda x: F.filter("near", lambda y: (y["at"] >= x["at"]) & (y["at"] < x["at"] + span)))
    found = met.select(*place, "terms", F.explode(stretch).alias("words")).where(enough(F.col("words")))
    found = found.select(*place, F.col("words")[0]["at"].alias("start"), (F.element_at("words", -1)["at"] + 1).alias("end")).distinct()
    order = Window.partitionBy(*place).orderBy("start", "end")
    apart = F.col("start") > F.coalesce(F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))
    joined = found.withColumn("apart", apart.cast("int")).withColumn("passage", F.sum("apart").over(order))
    return joined.groupBy(*place, "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"))


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", missing: int = MISSING_WORDS
) -> DataFrame:
    """Document words that lie in an exact occurrence of a benchmark window.

    A window is ``window`` consecutive words of an item, or all words of a
    shorter one. Words are runs of digits, letters and non-ASCII characters; A-Z
    equal a-z. Returns a row for each document row: doc_id, n_words, n_hit (words
    hit), items (ids of the items with windows in it, as sorted strings) and
    spans (start and end of each passage, as word numbers from 0; passages of
    different items may overlap). Null and empty texts have no words. An item
    without an id hits words but is not listed.

    ``near`` lists proximity matches as (item, start, end), exact ones included:
    all distinct words of a window but ``missing`` lie within one and a half times
    its length, in any order. Windows with less than half as many distinct words
    as a full one has words are only matched exactly.
    """
    # a hash of the text tells rows apart that share an id or have none
    items = benchmark.select(F.struct(F.col(item_col).alias("id"), F.xxhash64(item_text_col).alias("version")).alias("item"), F.col(item_text_col).alias("text")).distinct()
    items = items.select("item", F.posexplode(_words(F.col("text"))).alias("at", "word")).where("word <> ''")
    items = stored(items.select("item", "at", F.xxhash64("word").alias("term"), "word"), "benchmark_words")
    terms = stored(items.select("word", "term").distinct(), "benchmark_terms")

    texts = documents.select(F.col(id_col).alias("doc_id"), F.coalesce(id_col, F.lit(0)).alias("id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"))
    opens_late = F.when(_words(F.substring("text", 1, 1))[0] == "", 1).otherwise(0)
    postings = texts.select("id", "version", F.posexplode(_words(F.col("text"))).alias("position", "word"))
    index = stored(postings.join(terms, "word").select("term", "id", "version", "position"), "postings")

    windows = stored(_windows(items, index.groupBy("term").agg(F.count("*").alias("uses")), window), "item_windows")
    lookups = _lookups(windows)
    place = ["id", "version", "position", "term"]
    lined_up = (
        index.join(stored(lookups, "benchmark_lookups"), "term")
        .select("item", "id", "version", (F.col("position") - F.col("at")).alias("shift"), "next_at", F.col("next_term").alias("term"))
        .withColumn("position", F.col("shift") + F.col("next_at"))
        .join(index, place, "left_semi")
        .select("item", "id", "version", "shift")
        .distinct()
    )
    same = lined_up.join(items.select("item", "at", "term"), "item").withColumn("position", F.col("shift") + F.col("at")).join(index, place, "left_semi")
    alignment = ["item", "id", "version", "shift"]
    runs = same.withColumn("run", F.col("at") - F.row_number().over(Window.partitionBy(*alignment).orderBy("at")))
    runs = runs.groupBy(*alignment, "run").agg(F.min("position").alias("start"), F.count("*").alias("length"))
    sizes = items.groupBy("item").agg(F.least(F.count("*"), F.lit(window)).alias("least"))
    passages = stored(runs.join(sizes, "item").where("length >= least").select("id", "version", "item", "start", "length"), "benchmark_passages")

    covered = passages.select("id", "version", F.explode(F.sequence("start", F.col("start") + F.col("length").cast("int") - 1)).alias("position")).distinct()
    hits = covered.groupBy("id", "version").agg(F.count("*").alias("n_hit"))
    found = passages.groupBy("id", "version").agg(
        F.array_sort(F.collect_set(F.col("item.id").cast("string"))).alias("items"),
        F.sort_array(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end")))).alias("spans"),
    )
    near = _near_passages(windows, index, window, missing).groupBy("id", "version").agg(F.sort_array(F.collect_list(F.struct(F.col("item.id").cast("string").alias("item"), "start", "end"))).alias("near"))
    near = stored(near, "near_passages")
    every = texts.select("doc_id", "id", "version", F.coalesce(F.regexp_count("text", F.lit(_ANY_CASE_WORD)), F.lit(0)).cast("long").alias("n_words"), opens_late.alias("before"))
    return every.join(found.join(hits, ["id", "version"]).join(near, ["id", "version"], "full"), ["id", "version"], "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        F.transform(F.coalesce("spans", F.array().cast("array<struct<start: int, end: bigint>>")), lambda s: F.struct((s["start"] - F.col("before")).alias("start"), (s["end"] - F.col("before")).alias("end"))).alias("spans"),
        F.transform(F.coalesce("near", F.array().cast(near.schema["near"].dataType)), lambda s: F.struct(s["item"].alias("item"), (s["start"] - F.col("before")).alias("start"), (s["end"] - F.col("before")).alias("end"))).alias("near"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` repeats passages of ``benchmark``."""
    found = find_benchmark_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "spans", "near"
    )

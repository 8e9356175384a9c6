"""Finding credentials in texts, and telling live ones from copied examples.

Tasks match patterns and hash what they find. The hashes are counted over the
whole corpus by distinct repository and owner: a value that several owners have
is an example that people copy, one that a single owner has may be live. Copies of
one text count once, as a text that spreads takes a live credential with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.storage import stored, table
from signalframe.llm.words import slices

KINDS = ("assign", "access", "hex", "live", "copied")
COPIED_OWNERS = 2

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
_HEX = re.compile("[0-9a-f]{16,}")
#: Long runs that mix cases and digits, as random keys do and words don't.
_RANDOM = re.compile(r"(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{24,}")
_LONG = re.compile("[A-Za-z0-9+/_-]{24,}")

_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("value", pa.binary())])


def find_candidates(text: str) -> list[tuple[int, int, int, str]]:
    """(start, number of the kind, end, value) of the base matches, and of
    random-looking runs outside them, in order."""
    found = [(m.start(), 0, m.end(), m[1]) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    found += [(m.start(), kind, m.end(), m[0]) for kind, p in ((1, _ACCESS), (2, _HEX)) for m in p.finditer(text)]
    base = list(found)
    for m in _LONG.finditer(text):
        if _RANDOM.fullmatch(m[0]) and not any(a < m.end() and m.start() < b for a, _, b, _ in base):
            found.append((m.start(), 3, m.end(), m[0]))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in slices(batch):
            spans = [
                [{"start": a, "kind": k, "end": b, "value": blake2b(v.encode(), digest_size=16).digest()} for a, k, b, v in find_candidates(t)] if t else []
                for t in piece.column("text").to_pylist()
            ]
            versions = [blake2b(t.encode(), digest_size=16).digest() if own else None for t, own in zip(piece.column("text").to_pylist(), spans)]
            others = [piece.column(c) for c in ("row", "doc_id", "owner", "repository")]
            yield pa.RecordBatch.from_arrays([*others, pa.array(versions, pa.binary()), pa.array(spans, pa.list_(_SPAN))], ["row", "doc_id", "owner", "repository", "version", "spans"])


def scan_secrets(documents: DataFrame, owner_col: str, repository_col: str, copied_owners: int = COPIED_OWNERS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Credentials of each text, a row for each input row.

    ``spans`` is an array of (start, kind, end, owners, repositories), in order;
    positions count code points, the end is exclusive, and kind is a position in
    ``KINDS``. The first three kinds come from patterns alone. A random-looking
    run outside them is "copied" if ``copied_owners`` owners or more have it, and
    "live" otherwise. Rows with equal texts count as one, of the first owner and
    repository among them. Null and empty texts have no spans; a null owner or
    repository counts as one.
    """
    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
    )
    kind = rows.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {kind}, owner string, repository string, version binary, spans array<struct<start: long, kind: int, end: long, value: binary>>"
    scanned = stored(rows.mapInArrow(_scan, schema), "secret_spans")
    spans = scanned.select("row", "owner", "repository", "version", F.inline("spans"))
    texts = spans.groupBy("value", "version").agg(F.min(F.struct("owner", "repository")).alias("first")).select("value", "first.*")
    by_owner = texts.groupBy("value", "owner", "repository").agg(F.lit(1).alias("one")).groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    spread = by_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    copied = (F.col("kind") == KINDS.index("live")) & (F.col("owners") >= copied_owners)
    judged = (
        spans.drop("repository", "owner", "version")
        .join(spread, "value")
        .withColumn("kind", F.when(copied, KINDS.index("copied")).otherwise(F.col("kind")))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(F.struct("start", "kind", "end", "owners", "repositories"))).alias("spans"))
    )
    return scanned.select("row", "doc_id").join(judged, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in ``documents``: counts by kind, and all spans as text. A source
    is taken for an owner, each of its documents for a repository."""
    found = scan_secrets(table(spark, data_dir, "documents"), "source", "doc_id")
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")

    def count(test):
        return F.size(F.filter("spans", test)).cast("long")

    def of_kind(kind: int):
        return lambda span: span["kind"] == kind

    return found.select(
        "doc_id",
        *[count(of_kind(k)).alias(f"n_{KINDS[k]}") for k in range(4)],
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
        count(lambda s: s["owners"] >= COPIED_OWNERS).alias("n_copied"),
    )

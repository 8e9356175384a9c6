"""SentencePiece encoding and decoding.

In the models this is for, a space becomes a marker at the start of a piece,
and no piece has a marker after another character. Pieces therefore never cross
from one marked word into the next: each distinct marked word is segmented once
and the ids are joined back by position.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signalframe.llm.chunk_table import ChunkTable
from signalframe.llm.storage import table
from signalframe.llm.words import slices

MODEL_FILE = "piece_bpe_32k.model"
_MARK = "▁"


def read_model(path: str) -> bytes:
    """The bytes of a tokenizer file, read on the driver and sent to the tasks."""
    with open(path, "rb") as f:
        return f.read()


def check_model(model: bytes) -> None:
    """Refuse a model for which marked words can't be segmented on their own."""
    from sentencepiece import sentencepiece_model_pb2

    proto = sentencepiece_model_pb2.ModelProto.FromString(model)
    norm = proto.normalizer_spec
    plain = norm.add_dummy_prefix and norm.escape_whitespaces and not norm.remove_extra_whitespaces and not norm.precompiled_charsmap
    if not plain or any(re.search(f"[^{_MARK}]{_MARK}", p.piece) for p in proto.pieces):
        raise ValueError("the model's pieces may cross white space, or it changes texts before it splits them")


def _encode(model: bytes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import sentencepiece

        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        lone = array("I", [processor.piece_to_id(_MARK)]).tobytes()

        def segment(words: list[str]) -> list[bytes]:
            # the processor puts the first marker back
            found = processor.encode([w[1:] for w in words], num_threads=1)
            return [array("I", ids).tobytes() if w != _MARK else lone for w, ids in zip(words, found)]

        words = ChunkTable(f"{_MARK}+[^{_MARK}]*", segment)
        begin, end = (array("I", [i]).tobytes() for i in (processor.bos_id(), processor.eos_id()))
        for batch in batches:
            for piece in slices(batch):
                ids = [begin + (words.packed(_MARK + t.replace(" ", _MARK)) if t else b"") + end for t in piece.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("doc_id"),
                        pa.array([len(i) // 4 for i in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                        pa.array([processor.decode(memoryview(i).cast("I").tolist()) for i in ids], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return run


def encode_pieces(documents: DataFrame, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts, with begin and end ids, and decode the ids again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit integers) and
    the decoded text, a row for each input row. Null is encoded as an empty
    text, which has the begin and end ids only.
    """
    model = read_model(model_path)
    check_model(model)
    texts = documents.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(_encode(model), f"doc_id {kind}, n_tokens long, ids binary, decoded string")


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of ``documents``, with digests of the ids and of the decoded texts."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_pieces(table(spark, data_dir, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )

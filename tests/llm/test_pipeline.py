import importlib
import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))
corpus_pipeline = importlib.import_module("corpus_pipeline")

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture
def corpus(spark, documents, prose, tmp_path):
    """A folder with made-up tables; build it from (doc_id, text) pairs."""
    passage = prose(30)

    def build(rows, labels=()):
        folder = str(tmp_path)
        documents(rows).select(COLUMNS).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame(list(labels), "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame([("item", passage)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
        return folder

    build.passage = passage
    return build


def test_all_stages(spark, corpus, prose):
    good = [(i, prose(60)) for i in range(400)]
    noise = " ".join("qxz#" * 3 + str(i) for i in range(60))
    copied, line = prose(80), prose(20)
    rows = good + [(500, noise), (501, copied), (502, copied + " end"), (503, f"{prose(20)} {corpus.passage} {prose(20)}"), (504, f"{line}\n{prose(40)}"), (505, f"{line}\n{prose(40)}")]
    folder = corpus(rows, [(i, 1, 0) for i in range(300)])
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, folder).collect()}
    assert len({*range(400)} & set(found)) >= 396
    assert not {500, 503} & set(found)
    assert found[501] == copied and not found.get(502, "")
    assert line in found[504] and line not in found[505]


@pytest.mark.parametrize("stage", [name for name in STAGES if name != "tokens"])
def test_odd_rows_of_each_stage(spark, corpus, documents, prose, stage):
    text = prose(40)
    rows = [(None, text), (None, None), (1, None), (2, ""), (3, text), (3, text), (4, prose(50))]
    folder = corpus(rows, [(3, 1, 0), (3, 1, 0), (None, None, 1)])
    kept = STAGES[stage](spark, spark.read.parquet(f"{folder}/documents.parquet"), folder)
    assert kept.columns == COLUMNS
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [1, 2, 3, 3, 4] and ids.count(None) == 2
    none = STAGES[stage](spark, documents([]).select(COLUMNS), folder)
    assert none.columns == COLUMNS and none.count() == 0

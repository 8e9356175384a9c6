import re

from signalframe.llm.secret_scan import KINDS, document_secrets, scan_secrets

# all credentials here are made up for the test
LIVE = "Zx9" + "qT7wLm2Kd8Rf4Vb6Nc1P" + "Yh3"
COPIED = "Ab1" + "Cd2Ef3Gh4Ij5Kl6Mn7Op" + "Qr8"


def base_matches(text):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, m.end()) for m in re.finditer(assign, text, re.I | re.A) if len(m[2]) >= 12]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return sorted(spans)


def test_base_spans_and_copied_values(documents):
    texts = [
        f"é🙂 PassWord = 'abcdefghijkl' and key {LIVE} end",
        f"token: password: longvalue123456 AKIA{'A' * 14} {COPIED}",
        f"secret=secret=abcdefghijkl {'0123456789abcdef' * 2} {COPIED}",
        "api-key=none apikey:short token=ſhort123456789",
        f"AKIAAKIA{'B' * 9} AKIAAKIA{'B' * 10} " + "deadbeef" * 3 + "G",
        None, "", " ", "clean prose only",
        "x " * 200_000 + "passwd=0123456789abcdef0123",
    ]
    rows = [(i, t, "en", f"source{i}") for i, t in enumerate(texts)]
    found = {r.doc_id: r.spans for r in scan_secrets(documents(rows), "source", "doc_id").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        assert [(s.start, s.kind, s.end) for s in found[i] if s.kind < 3] == base_matches(text or ""), text
    assert [(texts[0][s.start : s.end], KINDS[s.kind], s.owners) for s in found[0]][-1] == (LIVE, "live", 1)
    others = [(i, texts[i][s.start : s.end], KINDS[s.kind], s.owners) for i in range(1, len(texts)) for s in found[i] if s.kind >= 3]
    assert others == [(1, COPIED, "copied", 2), (2, COPIED, "copied", 2)]


def test_copies_of_one_text_keep_its_credential_live(documents):
    rows = [(i, f"deploy with {LIVE} today", "en", f"source{i}") for i in range(3)]
    found = scan_secrets(documents(rows), "source", "doc_id").collect()
    assert [[(KINDS[s.kind], s.owners, s.repositories) for s in r.spans] for r in found] == [[("live", 1, 1)]] * 3


def test_odd_tables(documents):
    assert scan_secrets(documents([]), "source", "doc_id").count() == 0
    twice = scan_secrets(documents([(None, f"k {LIVE}", None, None), (None, f"k {LIVE}", None, None), (1, None, None, None)]), "source", "doc_id").collect()
    assert sorted(len(r.spans) for r in twice) == [0, 1, 1]


def test_counts_of_each_kind(spark, documents, tmp_path):
    rows = [
        (1, f"{'0123456789abcdef'} then {'fedcba9876543210'}"),
        (2, f"token=abcdefghijkl AKIA{'C' * 16} password: mnopqrstuvwx"),
        (3, f"{LIVE} first, {'00112233445566778899'} last"),
        (4, None),
    ]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    found = document_secrets(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r.n_assign, r.n_access, r.n_hex, r.n_live) for r in found} == {1: (0, 0, 2, 0), 2: (2, 1, 0, 0), 3: (0, 0, 1, 1), 4: (0, 0, 0, 0)}

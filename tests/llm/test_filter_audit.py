import re
from itertools import permutations

from signalframe.llm.filter_audit import audit_filters


def failed(rows, doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    fails = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": any(c in "#$%&*|" for c in text),
        "E": any((other or "") == text and i < doc_id for i, other, _ in rows),
    }
    return {name for name, fail in fails.items() if fail}


def brute_force(rows, labels):
    """Apply every order of the filters to every part, document by document."""
    fails = {i: failed(rows, i, text or "") for i, text, _ in rows}
    expected = {}
    for part in {lang or "" for *_, lang in rows}:
        own = [i for i, _, lang in rows if (lang or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = set(own)
            for step, name in enumerate(order, 1):
                gone = {i for i in left if name in fails[i]}
                redundant = sum(name in fails[i] for i in own) - len(gone)
                left -= gone
                shares[name] += len(gone)
                good, toxic = (sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1))
                expected[part, "".join(order), step] = [len(left), len(gone), redundant, sum(fails[i] == {name} for i in own), good, toxic]
        for (where, order, step), counts in expected.items():
            if where == part:
                counts.append(shares[order[step - 1]])
    return {k: tuple(v) for k, v in expected.items()}


def audited(documents, spark, rows, labels):
    table = spark.createDataFrame([(i, q, t) for i, (q, t) in labels.items()], "doc_id long, quality int, toxic int")
    found = audit_filters(documents([(i, text, lang, "src") for i, text, lang in rows]), table).collect()
    result = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found}
    assert len(result) == len(found)
    return result


def test_equals_brute_force(documents, spark, prose, rng):
    rows = []
    for i in range(90):
        text = prose(rng.choice([0, 3, 150, 199, 200, 260, 900]))
        if rng.random() < 0.3:
            text = text.upper()
        if rng.random() < 0.3:
            text += " 5 % | é𝄞"
        rows.append((i * 7 - 40, text, rng.choice(["en", "de", None, ""])))
    rows += [(1000 + i, rng.choice(rows)[1], rng.choice(["en", "fr"])) for i in range(40)]
    rows += [(2000, None, "en"), (2001, "", "en"), (2002, " \t\n", "de"), (2003, "ab " * 70_000, "de")]
    labels = {i: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for i, *_ in rows if rng.random() < 0.6}
    assert audited(documents, spark, rows, labels) == brute_force(rows, labels)


def test_odd_tables(documents, spark):
    assert audited(documents, spark, [], {}) == {}
    repeated = [(None, "a", "en"), (5, "b", "en"), (5, "b", "en"), (6, "b", "en")]
    found = audited(documents, spark, repeated, {5: (1, 1)})
    assert found["en", "EABCD", 1] == (1, 1, 0, 0, 0, 0, 60)
    assert found["en", "ABCDE", 1][:2] == (0, 2)

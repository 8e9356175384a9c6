import re

from signalframe.llm.substring_dedup import remove_repeated_passages


def brute_force(rows, window):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    first = {}
    for i in sorted(words):
        for a in range(len(words[i]) - window + 1):
            first.setdefault(tuple(words[i][a : a + window]), i)
    result = {}
    for i, own in words.items():
        gone = set()
        for a in range(len(own) - window + 1):
            if first[tuple(own[a : a + window])] < i:
                gone |= set(range(a, a + window))
        result[i] = (len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))
    return result


def check(documents, rows, window):
    found = {r.doc_id: r for r in remove_repeated_passages(documents(rows), window).collect()}
    expected = brute_force(rows, window)
    assert {i: (r.n_words, r.n_removed, r.text) for i, r in found.items()} == expected
    for r in found.values():
        assert sum(s.end - s.start for s in r.removed) == r.n_removed
        assert all(a.end < b.start for a, b in zip(r.removed, r.removed[1:]))


def test_equals_brute_force(documents, prose, rng):
    passages = [prose(rng.randint(8, 30)) for _ in range(5)]
    rows = []
    for i in range(120):
        parts = [prose(rng.randint(0, 20)) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(passages))
        rows.append((i * 20, rng.choice([" ", "\n", " \t "]).join(parts)))
    check(documents, rows, 8)


def test_odd_rows(documents):
    ten = " ".join("abcdefghij")
    rows = [
        (5, ten),
        (3, ten),
        (-2, None),
        (7, ""),
        (8, " \n "),
        (9, "é " * 30),
        (10, f"  {ten}\x0b{ten}  "),
        (11, "a b"),
        (12, "é " * 9 + ten),
        (1 << 40, "long " * 400_000),
        ((1 << 40) + 1, "long " * 8),
    ]
    check(documents, rows, 8)


def test_repeats_inside_one_document_stay(documents):
    text = " ".join(["a b c d e"] * 6)
    (row,) = remove_repeated_passages(documents([(1, text)]), 5).collect()
    assert (row.n_removed, row.text) == (0, text)


def test_empty_table_and_missing_ids(documents):
    assert remove_repeated_passages(documents([])).count() == 0
    assert remove_repeated_passages(documents([(None, "a b c")])).count() == 0

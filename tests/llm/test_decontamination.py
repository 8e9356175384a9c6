import re

from signalframe.llm.decontamination import find_benchmark_passages


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(rows, items, window):
    result = []
    for i, text in rows:
        own, hit, ids = words(text), set(), set()
        for item, item_text in items:
            asked = words(item_text)
            size = min(window, len(asked))
            for a in range(len(asked) - size + 1 if size else 0):
                for b in range(len(own) - size + 1):
                    if own[b : b + size] == asked[a : a + size]:
                        hit |= set(range(b, b + size))
                        ids |= {str(item)} - {"None"}
        result.append((i, len(own), len(hit), sorted(ids), hit))
    return sorted(result, key=str)


def check(spark, documents, rows, items, window):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(documents(rows), benchmark, window).collect()
    covered = [(r.doc_id, r.n_words, r.n_hit, r["items"], {k for s in r.spans for k in range(s.start, s.end)}) for r in found]
    assert sorted(covered, key=str) == brute_force(rows, items, window)


def test_equals_brute_force(spark, documents, prose, rng):
    items = [(i, prose(rng.randint(1, 14)).title()) for i in range(25)]
    rows = []
    for i in range(80):
        asked = rng.choice(items)[1].split()
        a = rng.randint(0, len(asked) - 1)
        rows.append((i, f"{prose(rng.randint(0, 15))}, {'; '.join(asked[a:])}. {prose(5)}"))
    check(spark, documents, rows, items, 4)


def test_odd_rows(spark, documents):
    items = [(1, "the the the the the"), (2, None), (3, ""), (4, "Éa b-c"), (5, "one"), (5, "two three"), (None, "nine ten"), (10, "a b a b a b"), (2, "...")]
    rows = [
        (1, "the the the the"), (2, None), (3, " ..."), (4, "x Éa B c y"), (5, "éa b c"), (6, "ONE"), (6, "two three one"), (6, "ONE"),
        (None, "nine ten"), (7, "--a b a b a b a b--"), (8, "the " * 3000), (9, "only other words"),
    ]
    check(spark, documents, rows, items, 3)


def test_empty_tables(spark, documents):
    check(spark, documents, [], [(1, "a b")], 3)
    check(spark, documents, [(1, "a b")], [], 3)


def test_edited_passages_are_near(spark, documents, prose):
    item = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu") for b in "bcdfgh"]
    # made-up edits: a word changed, dropped or inserted once in eight words
    changed = ["other" if i % 8 == 4 else w for i, w in enumerate(item)]
    dropped = [w for i, w in enumerate(item) if i % 8 != 4]
    inserted = [x for i, w in enumerate(item) for x in ([w, "other"] if i % 8 == 4 else [w])]
    scattered = [x for w in item for x in (w, "and", "then")]
    texts = [f"{prose(2000)} {' '.join(words)} {prose(30)}" for words in (changed, dropped, inserted, scattered, item)] + [". " + " ".join(changed)]
    found = find_benchmark_passages(documents(list(enumerate(texts))), spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
    rows = {r.doc_id: r for r in found}
    assert [rows[i].n_hit for i in range(6)] == [0, 0, 0, 0, 24, 0]
    assert [[(s["item"], s.start, s.end) for s in rows[i].near] for i in range(6)] == [[("7", 2000, 2024)], [("7", 2000, 2021)], [("7", 2000, 2027)], [], [("7", 2000, 2024)], [("7", 0, 24)]]

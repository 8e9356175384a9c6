import random
import re

from signalframe.llm import jaccard_join
from signalframe.llm.jaccard_join import similar_documents


def brute_force(rows, size=3, percent=90):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(len(words) - size, 0) + 1)} if words else set()
    name = {i: i for i in sets}

    def root(i):
        while name[i] != i:
            i = name[i]
        return i

    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            x, y = sets[a], sets[b]
            if x and y and 100 * min(len(x), len(y)) >= percent * max(len(x), len(y)) and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((root(a), root(b)))
                name[high] = low
    return {i: (len(sets[i]), root(i)) for i in sets}


def check(documents, rows, **settings):
    found = similar_documents(documents(rows), **settings).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == brute_force(rows)


def edited(rng, text, changes):
    """The text with some words replaced by made-up ones."""
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "".join(rng.choice("abcdefgh") for _ in range(7))
    return " ".join(words)


def test_equals_brute_force_with_edited_copies(documents, prose):
    rng = random.Random(5)
    crowd, line, texts = prose(200), prose(20), []
    texts += [edited(rng, crowd, rng.randint(0, 9)) for _ in range(200)]
    texts += [crowd] * 30
    for _ in range(70):
        base = prose(rng.randint(5, 250)) + rng.choice(["", " " + line])
        texts += [edited(rng, base, rng.randint(0, 5)) for _ in range(rng.randint(1, 5))]
    rng.shuffle(texts)
    check(documents, [(i * 3 - 50, t) for i, t in enumerate(texts)])


def test_links_between_members_that_are_unlike_their_leader(documents, prose):
    shared, texts = prose(200), []
    for _ in range(60):
        common = prose(14)
        texts += [f"{shared} {common} {prose(4)}" for _ in range(2)]
    check(documents, list(enumerate(texts)))


def test_short_texts_made_of_frequent_words(documents):
    rng = random.Random(8)
    check(documents, [(i, " ".join(rng.choice("ab") for _ in range(rng.randint(1, 30)))) for i in range(300)])


def test_few_buckets_and_small_blocks(documents, prose, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK", 16)
    monkeypatch.setattr(jaccard_join, "COLUMNS", 50)
    rng = random.Random(9)
    crowd = prose(160)
    rows = [(i, edited(rng, crowd, rng.randint(0, 7))) for i in range(120)]
    check(documents, rows)


def test_odd_rows(documents, prose):
    long = prose(60_000)
    check(documents, [(1, None), (2, ""), (3, " "), (4, "a b"), (5, "A  B"), (6, "a b c"), (7, None), (8, long), (9, long + " end"), (10, "a b\na b a b a b"), (-4, "é b")])
    assert similar_documents(documents([])).count() == 0
    found = similar_documents(documents([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (4, "x y z"), (9, "a b c d e f")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(4, 4), (4, 4), (4, 4), (9, 4)]


def test_a_large_family_is_listed_once_for_all_that_it_meets(spark):
    placed = spark.createDataFrame([(i, 1, 1) for i in range(1, 51)] + [(i, i, i) for i in range(100, 120)], "doc long, family long, component long")
    apart = spark.createDataFrame([(1, i) for i in range(100, 119)] + [(118, 119)], "p long, q long")
    rows = jaccard_join.family_meetings(apart, placed).collect()
    assert len(rows) == 50 + 19 + 2
    sides = {side: {(r.meeting, r.doc) for r in rows if r.side == side} for side in (0, 1)}
    met = {frozenset((a, b)) for host, a in sides[0] for other, b in sides[1] if host == other}
    assert met == {frozenset((a, b)) for a in range(1, 51) for b in range(100, 119)} | {frozenset((118, 119))}

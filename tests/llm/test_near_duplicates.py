import random
import re

from signalframe.llm import near_duplicates as module
from signalframe.llm.near_duplicates import near_duplicates


def brute_force(rows, size):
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
            if x and y and 5 * len(x) >= 4 * len(y) and 5 * len(y) >= 4 * len(x) and 100 * len(x & y) >= 80 * len(x | y):
                low, high = sorted((root(a), root(b)))
                name[high] = low
    return {i: (len(sets[i]), root(i), root(i) == i) for i in sets}


def check(documents, rows, size=4):
    found = near_duplicates(documents(rows), size).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, size)


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = "".join(rng.choice("abcdefgh") for _ in range(7))
    return " ".join(words)


def test_equals_brute_force_with_a_dense_group(documents, prose):
    rng = random.Random(5)
    crowd, texts = prose(150), []
    texts += [edited(rng, crowd, rng.randint(0, 6)) for _ in range(220)]
    texts += [crowd] * 40
    for _ in range(60):
        base = prose(rng.randint(5, 200))
        texts += [edited(rng, base, rng.randint(0, 8)) for _ in range(rng.randint(1, 4))]
    rng.shuffle(texts)
    check(documents, [(i * 3 - 50, t) for i, t in enumerate(texts)])


def test_odd_rows(documents, prose):
    long = prose(60_000)
    check(documents, [(1, None), (2, ""), (3, " "), (4, "a b"), (5, "A  B"), (6, "a b c"), (7, None), (8, long), (9, long + " end"), (10, "a b\na b a b a b"), (-4, "é b")])


def test_empty_table_and_repeated_ids(documents):
    assert near_duplicates(documents([])).count() == 0
    found = near_duplicates(documents([(None, "a b c d e f"), (4, "a b c d e f"), (4, "a b c d e f"), (9, "a b c d e f")])).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(4, 4, True), (4, 4, True), (9, 4, False)]


def test_nodes_beyond_one_task(documents, prose):
    rng = random.Random(11)
    crowd = prose(150)
    texts = [edited(rng, crowd, rng.randint(0, 4)) for _ in range(150)] + [prose(40) for _ in range(30)]
    rows = list(enumerate(texts))
    found = near_duplicates(documents(rows), 4, task_node=50).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, 4)


def template_family(prose, pairs):
    """Texts that share 170 words, which makes them 72 % alike. Each two that
    follow each other also share half of the rest, and are 83 % alike."""
    shared = prose(170)
    for _ in range(pairs):
        common = prose(15)
        yield from (f"{shared} {common} {prose(15)}" for _ in range(2))


def test_pairs_within_a_template_family(documents, prose):
    check(documents, list(enumerate(template_family(prose, 150))))


def test_template_family_beyond_one_task(documents, prose):
    rows = list(enumerate(template_family(prose, 60)))
    found = near_duplicates(documents(rows), 4, task_node=60).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == brute_force(rows, 4)


def test_a_family_without_links_does_not_return_all_its_pairs(documents, prose, monkeypatch):
    shared, found = prose(170), []
    pairs = module.candidate_pairs

    def counted(*args, **options):
        found.append(pairs(*args, **options))
        return found[-1]

    monkeypatch.setattr(module, "candidate_pairs", counted)
    rows = [(i, f"{shared} {prose(30)}") for i in range(300)]
    check(documents, rows)
    assert len(found) == 2
    assert found[1].count() < len(rows)

"""Ranked search, fingerprints and spelling variants against brute force over small and odd rows."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from sparkbasket.llm import lexical_search, simhash, spelling

DOC_SCHEMA = "doc_id long, text string, item_id string, fingerprint string, word string, n string"


def made_up_words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefgé", k=rng.randint(3, 6))) for _ in range(count)]


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, repeated and very long texts among ordinary ones."""
    rng, known = random.Random(1), made_up_words(2, 300)
    ordinary = {i: " ".join(rng.choices(known, k=rng.randint(1, 80))) for i in range(10, 250)}
    same = {i: ordinary[10] for i in range(250, 260)} | {i: ordinary[11].upper() + "." for i in range(260, 265)}
    return {1: None, 2: "", 3: " \t\n ", 4: "x", 5: " ".join(rng.choices(known, k=150_000)), 6: "漢字 😀 É-é É_é 12"} | ordinary | same


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b", "c", "d") for i, t in texts.items()], DOC_SCHEMA).repartition(3)


def lower(text: str) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def ranked(texts: dict, queries: dict, k: int) -> set[tuple]:
    """All scores by definition, in Python integers."""
    def terms(text: str) -> Counter:
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text)))

    found = {i: terms(t) for i, t in texts.items()}
    n, total = sum(map(bool, found.values())), sum(c.total() for c in found.values())
    held = Counter(t for c in found.values() for t in c)
    rows = set()
    for item, text in queries.items():
        scores = []
        for doc, has in found.items():
            m = 75 + 25 * has.total() * n // total
            score = sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * held[t] + 1))) * (10**9 * has[t] // (1000 * has[t] + 12 * m))
                        for t, times in terms(text).items() if t in has)
            scores.append((-score, doc))
        rows |= {(item, place + 1, doc, -score) for place, (score, doc) in enumerate(sorted(scores)[:k]) if score < 0}
    return rows


@pytest.mark.parametrize("block", [512, 7])
def test_ranked_search_equals_scoring_every_document(spark, docs, texts, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_QUERIES", block)
    queries = {i: " ".join(made_up_words(2, 300)[i:i + 12]) for i in range(20)}
    queries |= {50: None, 51: "", 52: "!?", 53: texts[10], 54: "unknown words only", 55: "É 漢字", 56: texts[5][:20_000]}
    items = spark.createDataFrame([*queries.items(), (53, texts[10])], "item_id long, text string")
    found = lexical_search.ranked_search(docs, items, 9)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == ranked(texts, queries, 9)


def test_ranked_search_prunes_most_documents(monkeypatch):
    """Once good documents are known, few others are scored in full."""
    rng = np.random.default_rng(3)
    counts, weights = np.array([[2, 1, 1, *[0] * 47]]), rng.integers(3000, 9000, 50)
    search = lexical_search.Search(counts, weights)
    best, scored = lexical_search.Best(1, 5), []
    monkeypatch.setattr(best, "add", lambda q, d, s: (scored.append(len(q)), lexical_search.Best.add(best, q, d, s)))
    size, count = 6, 20_000
    term = np.concatenate([rng.choice(50, size, replace=False) for _ in range(count)])
    impact = rng.integers(1, 10**6, size * count)
    search.scan(np.arange(count), np.arange(0, size * count + 1, size), term, impact, best)
    scores = ((counts[0] * weights)[term] * impact).reshape(count, size).sum(1)
    assert best.doc.tolist() == np.lexsort((np.arange(count), -scores))[:5].tolist()
    assert sum(scored) < count / 4


def test_ranked_search_on_empty_tables(spark, docs):
    items = spark.createDataFrame([(1, "x")], "item_id long, text string")
    assert lexical_search.ranked_search(docs, items.limit(0)).count() == 0
    assert lexical_search.ranked_search(docs.limit(0), items).count() == 0


def slow_fingerprint(text: str | None, words: int) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(found[i:i + words]) for i in range(max(1, len(found) - words + 1))] if found else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids: list, linked) -> dict:
    """Each id's smallest reachable id."""
    first = {i: i for i in ids}
    for a in ids:
        for b in ids:
            if first[a] != first[b] and linked(a, b):
                low, high = sorted((first[a], first[b]))
                first = {i: low if f == high else f for i, f in first.items()}
    return first


def test_fingerprint_groups_match_all_pairs(spark, docs, texts):
    prints = {i: slow_fingerprint(t, 3) for i, t in texts.items() if i != 5}
    expected = groups(list(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 3)
    found = {r["doc_id"]: r for r in simhash.simhash_groups(docs.where("doc_id <> 5"), words=3).collect()}
    assert {i: (r["fingerprint"] % 2**64, r["component_id"]) for i, r in found.items()} == {i: (prints[i], expected[i]) for i in prints}
    assert found[3]["component_id"] == 1
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


def test_long_texts_are_hashed_in_blocks(texts, monkeypatch):
    expected = simhash.fingerprint(texts[5].encode())
    monkeypatch.setattr(simhash, "BLOCK", 1000)
    assert simhash.fingerprint(texts[5].encode()) == expected


def test_ids_may_repeat_or_be_missing(spark):
    rows = [(7, "one two three four"), (7, "five six seven eight"), (None, "one two three four"), (3, "five six seven eight"), (None, "nothing like it")]
    found = Counter((r["doc_id"], r["component_id"]) for r in simhash.simhash_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect())
    assert found == Counter({(7, 7): 1, (7, 3): 1, (3, 3): 1, (None, None): 2})


def test_fingerprints_link_up_to_three_bits_apart(spark):
    """A dense cluster: every fingerprint has many neighbours at each distance."""
    rng = random.Random(5)
    values = {0, -1, 1 << 62}
    for base in (rng.getrandbits(63), -rng.getrandbits(63)):
        for _ in range(250):
            value = base
            for bit in rng.sample(range(64), rng.randint(0, 4)):
                value ^= (1 << bit) - (1 << 64 if bit == 63 else 0)
            values.add(value)
    expected = {(a, b) for a in values for b in values if a < b and ((a ^ b) % 2**64).bit_count() <= 3}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    assert {tuple(r) for r in simhash.fingerprint_links(prints).collect()} == expected and len(expected) > 1000


def test_spelling_variants_match_all_pairs(spark):
    rng, counts = random.Random(6), {}
    for i in range(60):
        base = "".join(rng.choices("abcñ", k=rng.randint(5, 9)))
        for _ in range(6):  # the word, and others with up to two changes
            word = list(base)
            for _ in range(rng.randint(0, 2)):
                at = rng.randrange(len(word))
                word[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "ñ", "zz"])
            counts["".join(word)] = rng.choice([1, 2, 3, 6, 7, 20, 50])
    rows = [(w, 1) for w, n in counts.items() for _ in range(n - 1)] + [(w, 1) for w in counts] + [(None, 5), ("", 9), ("tiny", 9)]
    found = {r["word"]: tuple(r)[1:] for r in spelling.spelling_variants(spark.createDataFrame(rows, "word string, n long")).collect()}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        short, long = sorted((a, b), key=len)
        return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))

    words = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    others = defaultdict(list)
    for a in words:
        others[a] = sorted((b for b in words if near(a, b)), key=lambda b: (-words[b], b))
    forms = {w: o[0] for w, o in others.items() if o and words[o[0]] >= 2 * words[w]}

    def root(word: str) -> str:
        return root(forms[word]) if word in forms else word

    assert found == {w: (forms.get(w), root(w), n, len(others[w]), words.get(forms.get(w))) for w, n in words.items()}
    assert any(root(w) != f for w, f in forms.items())


def test_words_of_odd_texts(spark, docs, texts):
    found = {(r["doc_id"], r["word"]): r["n"] for r in spelling.text_words(docs, min_length=1).collect()}
    expected = Counter((i, w) for i, t in texts.items() for w in re.findall("[A-Za-zÀ-ÿ]+", lower(t)))
    assert found == expected and (6, "É") in found
    assert spelling.spelling_variants(spelling.text_words(docs.limit(0))).count() == 0


def test_fingerprint_joins_broadcast_nothing(spark):
    """Tables that grow with the documents would fill the driver's memory on their way to the tasks."""
    docs = spark.createDataFrame([(i, f"one two three four five {i % 3}") for i in range(9)], "doc_id long, text string")
    prints = simhash.document_fingerprints(docs, 3).select("fingerprint").distinct()
    for found in (simhash.fingerprint_links(prints), simhash.simhash_groups(docs, 3)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()

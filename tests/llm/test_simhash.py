import random
from collections import Counter
from itertools import combinations

import xxhash
from pyspark.sql import functions as F

from squall.llm.components import connected_components
from squall.llm.simhash import covering_masks, near_duplicates, near_links, text_fingerprint
from squall.llm.texts import Scratch


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in words.replace("\t", " ").replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    ones = Counter(bit for s in shingles for bit in range(64) if xxhash.xxh64_intdigest(s.encode(), 42) >> bit & 1)
    return sum(1 << bit for bit, n in ones.items() if 2 * n > len(shingles))


def components_by_search(nodes, near):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in near:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_fingerprint_is_the_majority_of_shingle_hashes():
    rng = random.Random(1)
    for text in [None, "", " \n", "One", "one two", "A b\tC d e a b c", *(" ".join(rng.choices("Äa b C dd É".split(), k=50)) for _ in range(20))]:
        assert text_fingerprint(text) == plain_fingerprint(text)


def test_masks_cover_every_pair_in_the_radius():
    masks = covering_masks(3)
    assert len(masks) == 15
    for bits in combinations(range(64), 3):
        assert any(not mask & sum(1 << b for b in bits) for mask in masks)


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    base = [[f"w{rng.randrange(5000)}" for _ in range(300)] for _ in range(12)]
    rows = [(0, None), (1, ""), (2, "one"), (3, "ONE")]
    for i in range(4, 160):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = f"x{rng.randrange(9)}"
        rows.append((i, " ".join(words)))
    rows.append(rows[-1])
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("component", F.lit("other"))
    prints = {i: text_fingerprint(t) for i, t in rows}
    near = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    assert len(near) > 100
    found = near_duplicates(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.component for r in found} == components_by_search(prints, near)


def test_split_buckets_lose_no_link(spark):
    rng = random.Random(3)
    prints = {0}
    while len(prints) < 300:  # one dense cloud: nearly all share buckets
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(12) ^ 1 << rng.randrange(64))
    rows = list(enumerate(p - (p >> 63 << 64) for p in sorted(prints)))
    table = spark.createDataFrame(rows, "node long, print long")
    near = [(a, b) for (a, x), (b, y) in combinations(rows, 2) if ((x ^ y) % 2**64).bit_count() <= 3]
    for block in (1024, 20):
        links = [tuple(r) for r in near_links(table, block=block).collect()]
        assert all(src > dst for src, dst in links)
        assert components_by_search(dict(rows), links) == components_by_search(dict(rows), near)


def test_components_of_chains_and_stars(spark):
    links = [(i + 1, i) for i in range(0, 60)] + [(i, 100) for i in range(101, 400)] + [(900, 350), (900, 800)]
    expected = components_by_search({n for pair in links for n in pair}, links)
    table = spark.createDataFrame(links, "src long, dst long")
    found = connected_components(table, Scratch(spark, "test"))
    assert {r.node: r.component for r in found.collect()} == {n: c for n, c in expected.items() if n != c}
    assert connected_components(table.limit(0), Scratch(spark, "test")).count() == 0


def test_no_documents(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0

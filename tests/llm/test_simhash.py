import random
from itertools import combinations

import numpy as np
import xxhash

from menucast.llm import simhash
from rows import ODD_TEXTS, by_id, documents, words


def slow_fingerprint(text):
    tokens = "".join(c.lower() if "A" <= c <= "Z" else c for c in text).split()
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def classes(nodes, linked):
    root = {n: n for n in nodes}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n
    for a, b in linked:
        a, b = sorted((top(a), top(b)))
        root[b] = a
    return {n: top(n) for n in nodes}


def test_fingerprints_match_a_plain_count_of_bits():
    for text in ["", "One", "a b C", "a b c d", "É a B " * 9, " ".join(words(300, 1))]:
        assert simhash.fingerprint(text) % 2**64 == slow_fingerprint(text)


def test_groups_match_all_pairs(spark):
    base = words(150, 2)
    rng, rows = random.Random(3), []
    for i in range(150):
        text = list(base if i % 3 else words(40, 100 + i))
        for _ in range(i % 5):
            text[rng.randrange(len(text))] = "edited"
        rows.append((i, " ".join(text)))
    prints = {i: slow_fingerprint(t) for i, t in rows}
    want = classes(prints, [p for p in combinations(prints, 2) if (prints[p[0]] ^ prints[p[1]]).bit_count() <= 4])
    found = by_id(simhash.near_duplicates(documents(spark, rows)))
    assert {i: r.component_id for i, r in found.items()} == want
    assert all(r.fingerprint == f"{prints[i]:016x}" for i, r in found.items())


def test_blocks_of_any_size_connect_every_close_pair():
    rng = np.random.default_rng(5)
    for n in (10, 10**6, 10**9):
        masks = np.array(simhash.block_masks(n)).view(np.uint64)
        for _ in range(300):
            flips = sum(1 << int(b) for b in rng.choice(64, 4, replace=False))
            assert (masks & np.uint64(flips) == 0).any()


def test_large_buckets_are_connected_without_all_pairs():
    rng = np.random.default_rng(6)
    fps = np.unique(np.array([7 ^ sum(1 << int(b) for b in rng.choice(64, 3, replace=False)) for _ in range(400)] + [2**63 - 1, 2**63 - 2], np.uint64))
    a, b = simhash.bucket_links(np.zeros(len(fps), np.int64), fps)
    assert len(a) < len(fps)
    want = classes(fps.tolist(), [(int(x), int(y)) for x, y in combinations(fps, 2) if int(x ^ y).bit_count() <= 4])
    assert classes(fps.tolist(), zip(a.tolist(), b.tolist())) == want


def test_odd_and_no_rows(spark):
    found = simhash.near_duplicates(documents(spark, ODD_TEXTS)).collect()
    assert len(found) == len(ODD_TEXTS)
    assert {r.component_id for r in found if r.fingerprint == "0" * 16} == {1}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0

"""SimHash near-duplicates against a comparison of all pairs."""

from __future__ import annotations

import random

from xxhash import xxh64

from motorlens.llm import components, simhash


def plain_fingerprint(text: str) -> int:
    words = [w for w in "".join(c.lower() if "A" <= c <= "Z" else c for c in text).replace("\n", " ").split(" ") if w]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(pairs, nodes):
    root = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprints():
    texts = ["", "One", "one TWO", "É a b c d", "a b c a b c a b c\n a b", "x " * 40_000 + "y"]
    assert [simhash.fingerprint(t) for t in texts] == [plain_fingerprint(t) for t in texts]
    assert simhash.fingerprint(None) == 0


def test_every_close_pair_is_found(spark):
    random.seed(5)
    values = set()
    for _ in range(60):
        value = random.getrandbits(64)
        for flips in (0, 1, 2, 3, 3, 4, 5):
            near = value
            for bit in random.sample(range(64), flips):
                near ^= 1 << bit
            values.add(near)
    signed = [(v - (1 << 64) if v >> 63 else v,) for v in values]
    table = spark.createDataFrame(signed, "fingerprint long")
    found = {frozenset((r.a, r.b)) for r in simhash.similar_fingerprints(table).collect()}
    mask = (1 << 64) - 1
    expected = {
        frozenset((a, b)) for (a,) in signed for (b,) in signed if a < b and ((a ^ b) & mask).bit_count() <= 3
    }
    assert found == expected


def test_components_of_chains_and_hubs(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(500, 501), (501, 501), (501, 500)]
    table = spark.createDataFrame(pairs, "a long, b long")
    found = {r.node: r.root for r in components.connected_components(table).collect()}
    expected = plain_components(pairs, {n for pair in pairs for n in pair})
    assert found == {node: root for node, root in expected.items() if node != root}
    assert components.connected_components(table.limit(0)).count() == 0


def test_documents_join_their_component(spark):
    random.seed(2)
    words = [f"w{i}" for i in range(3000)]
    first, second = (" ".join(random.choices(words, k=400)) for _ in range(2))
    rows = [(9, first), (4, first), (4, first), (7, first + " end"), (5, second), (2, None), (3, ""), (None, " "), (None, "alone")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, component_id int")
    result = simhash.near_duplicates(docs).collect()
    print_of = {t: simhash.fingerprint(t) for _, t in rows}
    end_is_near = (print_of[first] ^ print_of[first + " end"]).bit_count() <= 3
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in result) == sorted(
        [(9, 4), (4, 4), (4, 4), (7, 4 if end_is_near else 7), (5, 5), (2, 2), (3, 2), (0, 2), (0, 0)]
    )
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 4, 5] + [7] * (not end_is_near)

import xxhash

from boxloom.llm import simhash
from boxloom.llm.components import connected_components
from tests.llm.helpers import documents, noise


def brute(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    runs = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_match_comparing_every_pair(spark):
    base = noise(1, 4000)
    rows = [(0, None), (1, ""), (9, " \n"), (2, "Two words"), (3, "two  WORDS"), (4, noise(4, 80)), (4, noise(4, 80)), (None, noise(5, 80))]
    rows += [(20 + i, base + "".join(f" extra{j}" for j in range(i * 3))) for i in range(12)]
    prints = [brute(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(prints):
        for j, b in enumerate(prints[:i]):
            if (a ^ b).bit_count() <= 3:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    expected = sorted((str(r[0]), p, str(least[g])) for r, p, g in zip(rows, prints, group))
    found = simhash.near_duplicates(documents(spark, rows)).collect()
    assert sorted((str(r.doc_id), r.fingerprint % 2**64, str(r.component_id)) for r in found) == expected


def test_links_at_three_bits_are_found_wherever_they_differ(spark):
    values = [0, 0b111, 1 << 40 | 1 << 41 | 1 << 3, 1 << 63 | 3 << 60, 0b11110000, -1]
    signed = [(v - 2**64 if v >= 2**63 else v,) for v in values]
    found = {(r.a, r.b) for r in simhash.links(spark.createDataFrame(signed, "fp long")).collect()}
    distance = lambda a, b: ((a ^ b) % 2**64).bit_count()
    assert found == {(a, b) for (a,) in signed for (b,) in signed if a < b and distance(a, b) <= 3}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 101), (None, 3), (7, 6)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}

import collections
import random

from boxloom.llm import spelling
from tests.llm.helpers import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_share_a_remainder_in_every_case():
    rng = random.Random(2)
    words = sorted({"".join(rng.choice("abcß") for _ in range(rng.randint(4, 7))) for _ in range(900)})
    words_with = collections.Counter(p for w in words for p in {w[i : i + 2] for i in range(len(w) - 1)})
    signed = {}
    for w in words:
        places, pivots = spelling.prefix_and_pivots(w, words_with)
        assert pivots[1] - pivots[0] >= 2 and set(pivots) <= set(places)
        own = {r for p in pivots for r in spelling.remainders(w, p, len(w))}
        signed[w] = own, {r for p in places for d in (-1, 0, 1) for r in spelling.remainders(w, p, len(w) + d)}
    for a in words:
        for b in words:
            if one_edit(a, b):
                assert signed[a][0] & signed[b][1] or signed[b][0] & signed[a][1], (a, b)


def test_pivots_are_the_rarest_disjoint_pairs():
    rng = random.Random(3)
    for _ in range(500):
        places = sorted(rng.sample(range(12), rng.randint(3, 8)))
        costs = [rng.randint(0, 9) for _ in places]
        cost = dict(zip(places, costs))
        a, b = spelling.rarest_disjoint(places, costs)
        assert b - a >= 2 and cost[a] + cost[b] == min(cost[x] + cost[y] for x in places for y in places if y - x >= 2)


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(5)
    base = ["".join(rng.choice("abé") for _ in range(rng.randint(4, 8))) for _ in range(60)]
    texts = [" ".join(w.upper() if rng.random() < 0.2 and w.isascii() else w for w in rng.choices(base, [2**-(i % 9) for i in range(60)], k=200)) for _ in range(30)]
    texts += [None, "", "12 漢字 a-b", texts[0], "ÀÉÎÕÜ ×÷ø Àéîõü " * 4, "b" * 3000 + " " + "b" * 3001, "kettel " * 40 + "kettels " * 15 + "kettelns " * 5]
    docs = documents(spark, list(enumerate(texts)))
    found = {r.word: r for r in spelling.group_variants(spelling.count_words(docs)).collect()}
    counts = collections.Counter()
    for t in texts:
        low = "".join(c.lower() if "A" <= c <= "Z" else c if "a" <= c <= "z" or "\xc0" <= c <= "\xff" else " " for c in t or "")
        counts.update(low.split(" "))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: sorted((-words[v], v) for v in words if one_edit(w, v)) for w in words}
    form = {w: near[w][0][1] if near[w] and -near[w][0][0] >= 2 * words[w] else None for w in words}

    def root(w):
        return root(form[w]) if form[w] else w

    assert {w: (r.n, r.n_near, r.form, r.form_n, r.root) for w, r in found.items()} == {w: (n, len(near[w]), form[w], words.get(form[w]), root(w)) for w, n in words.items()}
    assert any(form[form[w]] for w in words if form[w])
    assert spelling.group_variants(spelling.count_words(documents(spark, []))).count() == 0

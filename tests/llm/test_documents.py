"""Operators over whole documents, against brute force and stated rules. All texts are made up."""

import random
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetwatch.llm import set_links
from fleetwatch.llm.components import components
from fleetwatch.llm.interleaving import interleaved
from fleetwatch.llm.minhash_groups import least_equal, near_duplicates
from fleetwatch.llm.mixing import mixed, word_count
from fleetwatch.llm.shingle_join import DenseSketches, shingle_sets, similar_documents
from fleetwatch.llm.term_fingerprints import Fingerprints, fingerprints_with_edits, lexicon

ODD_TEXTS = [None, "", "  \t\n", "one", "one two three", "ONE two three"]


def words(rng, n, of=400):
    return [f"w{rng.randrange(of)}" for _ in range(n)]


def copies_with_edits(rng, texts, many):
    """Copies of some texts with a few words replaced, so that similarities lie around the threshold."""
    out = []
    for _ in range(many):
        copy = list(rng.choice(texts))
        for _ in range(rng.randrange(6)):
            copy[rng.randrange(len(copy))] = f"new{rng.randrange(99)}"
        out.append(copy)
    return out


def brute_force_components(rows, width, percent):
    sets = {}
    for i, (doc_id, text) in enumerate(rows):
        found = (text or "").lower().split()
        sets[i] = {tuple(found[k:k + width]) for k in range(max(1, len(found) - width + 1))} if found else set()
    parent = list(range(len(rows)))

    def root(a):
        while parent[a] != a:
            a = parent[a]
        return a

    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    groups = defaultdict(list)
    for i in sets:
        groups[root(i)].append(rows[i][0])
    return Counter((rows[i][0], len(sets[i]), min(groups[root(i)])) for i in sets)


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80), (3, 75)])
def test_similar_documents_equal_brute_force(spark, width, percent):
    rng = random.Random(width)
    texts = [words(rng, rng.choice([5, 8, 13, 30, 60, 150])) for _ in range(60)]
    texts += copies_with_edits(rng, texts, 150)
    rows = list(enumerate([*ODD_TEXTS, *map(" ".join, texts), " ".join(texts[0]).upper()]))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = Counter(tuple(r) for r in similar_documents(docs, width, percent).collect())
    assert found == brute_force_components(rows, width, percent)


@pytest.mark.parametrize("width, percent", [(4, 80), (5, 70)])
def test_near_duplicates_equal_brute_force(spark, width, percent):
    rng = random.Random(percent)
    texts = [words(rng, rng.choice([5, 8, 13, 30, 60, 150])) for _ in range(60)]
    texts += copies_with_edits(rng, texts, 150)
    texts += [[*texts[0][:k], f"new{k}", *texts[0][k:]] for k in range(len(texts[0]))] * 2
    rows = list(enumerate([*ODD_TEXTS, *map(" ".join, texts), " ".join(texts[0]).upper(), "long " * 30_000]))
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("own")).repartition(5)
    found = near_duplicates(docs, width, percent).collect()
    assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == brute_force_components(
        rows, width, percent)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_near_duplicates_with_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (None, None), (3, "a b c d e f"), (3, "a b c d e f"), (5, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r["doc_id"], r["component_id"], r["kept"]) for r in found) == {
        (None, 3, False): 1, (None, None, True): 1, (3, 3, True): 2, (5, 5, True): 1}
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_posterior_keeps_pairs_at_the_threshold():
    """The chance of each verdict follows from the binomial distribution of equal hashes."""
    rng = random.Random(8)
    for n, least in zip((32, 64, 96, 128), least_equal(80, 1e-3)):
        draws = [sum(rng.random() < 0.8 for _ in range(n)) for _ in range(4000)]
        assert sum(d < least for d in draws) <= 20
        assert sum(sum(rng.random() < 0.3 for _ in range(n)) >= least for _ in range(400)) <= 20


def test_one_large_group_of_copies_and_repeated_rows(spark):
    rng = random.Random(3)
    base = words(rng, 80, of=5000)
    rows = [(i, " ".join([*base[:40], f"edit{i}", *base[41:]])) for i in range(300)] + [(500, "other text"), (500, "other text")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert Counter(r["component_id"] for r in found) == {0: 300, 500: 2}


def test_work_does_not_grow_with_chains_of_unlike_texts(spark, monkeypatch):
    """Texts that share keys with the next ones only are compared with those, not with the whole chain."""
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, " ".join(words(rng, 30, of=10 ** 6))) for i in range(40)], "doc_id long, text string")
    named = shingle_sets(docs, 4).localCheckpoint()
    nodes = [r["node"] for r in named.orderBy("doc_id").collect()]
    shared = spark.createDataFrame([(k, nodes[k + i], nodes[k]) for k in range(38) for i in (1, 2)], "key long, node long, pivot long")
    compared, rows_of = [], set_links._met_in_tiles

    def counted(*args):
        met = rows_of(*args)
        compared.extend(r["count"] for r in met.groupBy("root", "one", "two").count().collect())
        return met

    monkeypatch.setattr(set_links, "_met_in_tiles", counted)
    assert set_links.linked_sets(docs, named, shared, DenseSketches(85), 4, 85).count() == 0
    assert compared and max(compared) == 3


def test_many_passes_find_the_same_groups(spark, monkeypatch):
    rng = random.Random(9)
    texts = [words(rng, 60, of=5000) for _ in range(12)]
    texts = [[*rng.choice(texts)[:30], *rng.choice(texts)[30:]] for _ in range(60)]
    rows = list(enumerate(map(" ".join, texts + copies_with_edits(rng, texts, 60))))
    monkeypatch.setattr(set_links, "PASS_COPIES", 0.5)
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), 4, 85).collect()
    assert Counter(map(tuple, found)) == brute_force_components(rows, 4, 85)


def test_likely_links_connect_what_all_likely_pairs_connect():
    class Near:
        def likely(self, one, other):
            return np.flatnonzero(abs(one - other) <= 1)

    values = np.random.default_rng(6).permutation(np.repeat(np.arange(0, 900, 3), 4) + np.tile([0, 0, 1, 1], 300))
    component = np.arange(len(values)) // 2
    links = set_links._likely_links(component, values, Near())
    groups = np.arange(len(values))
    for a, b in links:
        assert component[a] != component[b] and abs(values[a] - values[b]) <= 1
        groups[groups == groups[b]] = groups[a]
    assert len(links) < len(values)
    for a in range(len(values)):
        near = (abs(values - values[a]) <= 1) & (component != component[a])
        assert (groups[near] == groups[a]).all()


def test_similar_documents_of_an_empty_table(spark):
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_chains_and_loops(spark):
    links = [(i, i + 1) for i in range(40)] + [(70, 60), (60, 50), (99, 99)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 60: 50, 70: 50}


def test_fingerprints_and_edited_texts(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(words(rng, 60))) for i in range(40)] + [(50, "naïve Ünï 𝒳 text"), (51, None), (52, ""), (53, "")]
    rows += [(60, rows[0][1]), (None, "no id")]
    found = {r["doc_id"]: r for r in fingerprints_with_edits(
        spark.createDataFrame(rows, "doc_id long, text string").repartition(4)).collect()}
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0], reverse=True)
    assert len(found) == len(rows)
    for (doc_id, text), (_, following) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        row = found[doc_id]
        assert (row["n_chars"], row["edited_sha256"]) == (len(text), sha256(edited.encode()).hexdigest())
        assert 0 <= row["near_edited"] <= 1 and 0 <= row["near_next"] <= 1
    assert found[60]["fingerprint"] == found[0]["fingerprint"] != found[1]["fingerprint"]
    assert found[53]["near_next"] == 1.0
    long = [found[i] for i in range(1, 40)]
    assert sum(r["near_edited"] for r in long) > 2 * sum(r["near_next"] for r in long)


def test_lexicon_holds_terms_of_middling_rarity(spark):
    rng = random.Random(11)
    texts = [" ".join(words(rng, rng.randrange(1, 60), 150)) for _ in range(300)] + [None, ""]
    counts = Counter(w for t in texts for w in set((t or "").split()))
    found = lexicon(spark.createDataFrame([(t,) for t in texts], "text string").repartition(5), 0.15, 0.18).value
    assert found == {w for w, n in counts.items() if 0.15 * len(texts) <= n <= 0.18 * len(texts)}
    assert 0 < len(found) < len(counts)


def test_only_terms_of_the_lexicon_count_where_a_text_has_any():
    make = Fingerprints(frozenset(["pump", "valve"]))
    assert (make.of("the pump and a valve") == make.of("Valve or pump of some other kind")).all()
    assert (make.of("the pump") != make.of("the valve")).any()
    plain = [make.of(" ".join(f"{a}{i}" for i in range(20))) for a in "xy"]
    assert plain[0].any() and (plain[0] != plain[1]).any()


def test_fingerprints_of_an_empty_table(spark):
    assert fingerprints_with_edits(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def reference_targets(sizes, weights, most):
    """Share all words by weight; share what full sources cannot take among the others, again and again."""
    target, left, open_ = dict.fromkeys(sizes, 0.0), float(sum(sizes.values())), set(sizes)
    while left > 1e-9 and open_:
        unit = left / sum(weights[s] for s in open_)
        left = 0.0
        for s in list(open_):
            target[s] += unit * weights[s]
            if target[s] >= most * sizes[s]:
                left += target[s] - most * sizes[s]
                target[s] = float(most * sizes[s])
                open_.remove(s)
    return target


def test_mix_follows_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "é", None]), " ".join(words(rng, rng.randrange(90)))) for i in range(1500)]
    rows += [(2000, "tiny", "just four words here"), (2001, "a", None), (2002, "void", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixed(docs.withColumn("size", word_count("text"))).collect()
    assert len(found) == len(rows)
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert 0 <= r["taken"] <= 3 * r["size"] and sum(r["shard_words"]) == r["taken"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = reference_targets(sizes, {s: i % 3 + 1 for i, s in enumerate(order)}, 3)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    for source, wanted in expected.items():
        assert abs(taken[source] - wanted) <= 32
    again = mixed(docs.repartition(7).withColumn("size", word_count("text"))).collect()
    assert {(r["doc_id"], r["taken"]) for r in again} == {(r["doc_id"], r["taken"]) for r in found}


def test_mix_of_tables_without_words(spark):
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixed(none).collect() == []
    blank = spark.createDataFrame([(1, "a", 0), (None, None, 0)], "doc_id long, source string, size long")
    assert [(r["taken"], r["target"]) for r in mixed(blank).collect()] == [(0, 0.0)] * 2


def test_shards_hold_the_mixture(spark):
    rows = [(i, "large" if i % 3 else "small") for i in range(1201)] + [(None, None), (7, "large"), (7, "large")]
    found = interleaved(spark.createDataFrame(rows, "doc_id long, source string"), 8).collect()
    shards = defaultdict(list)
    for r in found:
        shards[r["shard"]].append(r)
    assert sum(map(len, shards.values())) == len(rows) and sorted(shards) == list(range(8))
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1
    for rows in shards.values():
        assert sorted(r["slot"] for r in rows) == list(range(len(rows)))
        assert abs(sum(r["source"] == "small" for r in rows) - 401 / 8) <= 2


def test_fewer_rows_than_shards(spark):
    found = interleaved(spark.createDataFrame([(1, "a"), (2, "a"), (3, None)], "doc_id long, source string"), 8).collect()
    assert sorted(r["slot"] for r in found) == [0, 0, 0] and len({r["shard"] for r in found}) == 3
    assert interleaved(spark.createDataFrame([], "doc_id long, source string"), 8).collect() == []

"""Vector operators against brute force, on random vectors and odd rows made for these tests."""

import numpy as np

from skyroutes.llm import search, vectors


def rows():
    random = np.random.default_rng(3)
    base = random.normal(size=(60, 16))
    near = base[:20] + 0.02 * random.normal(size=(20, 16))
    good = [(i, [float(np.float32(x)) for x in v], i % 2) for i, v in enumerate([*base, *near])]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    return good + [(100 + i, v, 0) for i, v in enumerate(odd)] + [(200, good[0][1], None)]


def test_similar_vectors_are_linked_within_their_label(spark):
    given = rows()
    table = spark.createDataFrame(given, "vec_id long, embedding array<float>, label int")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table, 0.98).collect()}
    assert len(got) == len(given)
    for i, v, label in given[:80]:
        links = [j for j, w, other in given[:80] if i != j and label == other
                 and np.dot(v, w) >= 0.98 * np.linalg.norm(v) * np.linalg.norm(w)]
        assert got[i] == (len(links), min([i, *links]))
    assert all(got[i] == (0, i) for i, _, _ in given[80:])
    assert vectors.similar_vectors(table.limit(0), 0.98).count() == 0


def test_links_are_found_though_all_vectors_share_a_direction(spark):
    random = np.random.default_rng(7)

    def unit(x):
        return x / np.linalg.norm(x, axis=1, keepdims=True)

    shared = unit(random.normal(size=(1, 64)))
    base = unit(0.9 * shared + np.sqrt(1 - 0.9**2) * unit(random.normal(size=(1500, 64))))
    aside = random.normal(size=base.shape)
    aside = unit(aside - (aside * base).sum(1, keepdims=True) * base)
    near = 0.981 * base + np.sqrt(1 - 0.981**2) * aside
    rows = [(i, v.tolist(), 1) for i, v in enumerate([*base, *near])] + [(9000 + i, base[0].tolist(), 1) for i in range(50)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label long")
    got = {r.vec_id: (r.n_links, r.component_id) for r in vectors.similar_vectors(table, 0.98).collect()}
    assert np.mean([got[1500 + i][0] > 0 for i in range(1500)]) >= 0.9
    assert got[9000][1] == 0 and got[9000][0] == got[0][0] >= 50


def test_top_k_equals_brute_force(spark):
    table = spark.createDataFrame(rows(), "vec_id long, embedding array<float>, label int")
    table = table.where(search.usable("embedding"))
    table = table.select("vec_id", search.scaled_integers("embedding", 1024).alias("vector"))
    given = {r.vec_id: r.vector for r in table.collect()}
    got = search.top_k(table.where("vec_id % 10 = 0 OR vec_id = 105"), table, 3).collect()
    for i in {r.query_id for r in got}:
        scores = sorted((-int(np.dot(given[i], v)), j) for j, v in given.items() if j != i and len(v) == len(given[i]))
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == i] == scores[:3]
    assert 105 not in {r.query_id for r in got}
    assert search.top_k(table.limit(0), table, 3).count() == 0

"""Vector operators against products of all pairs."""

import numpy as np
import pytest

from meterline.llm import near_vectors, top_products


@pytest.fixture(scope="module")
def vectors(spark):
    """Made-up vectors with near copies, equal ones, and ones that take no part."""
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(400, 16))
    rows[100:160] = rows[0] + rng.normal(size=(60, 16)) * 0.05
    rows[200:220] = rows[1]
    rows[220] = rows[1] * 3
    data = [(i, [float(x) for x in r]) for i, r in enumerate(rows)]
    data += [(500, None), (550, [0.0] * 16), (600, [float("nan")] * 16), (650, [None] * 16), (700, [float("inf")] + [1.0] * 15), (750, [])]
    return spark.createDataFrame(data, "vec_id bigint, embedding array<double>"), rows


def test_links_match_all_pairs(vectors):
    table, rows = vectors
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    linked = unit @ unit.T >= 0.95
    got = {r["vec_id"]: r for r in near_vectors.link_vectors(table).collect()}
    found = np.array([got[i]["n_links"] for i in range(len(rows))])
    assert (found <= linked.sum(1) - 1).all() and found.sum() >= 0.9 * (linked.sum() - len(rows))
    assert got[220]["component_id"] == got[200]["component_id"] == 1 and not got[220]["kept"]
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in (500, 550, 600, 650, 700, 750))


def best_products(rows):
    """The five best of all products for each id that 50 divides, and for 550, which is zero."""
    whole = np.floor(rows * 256).astype(int)
    zero = np.zeros(16, int)
    ids, whole = np.append(np.arange(len(rows)), 550), np.vstack((whole, zero))
    want = []
    for q in np.flatnonzero(ids % 50 == 0):
        scores = whole @ whole[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:5]
        want += [(int(ids[q]), k + 1, int(ids[j]), int(scores[j])) for k, j in enumerate(order)]
    return sorted(want)


def test_best_products_match_all_pairs(vectors):
    table, rows = vectors
    got = top_products.top_products(table, table.filter("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, got)) == best_products(rows)


def test_queries_repeated_for_many_buckets_stay_off_the_driver(vectors, monkeypatch, capsys):
    monkeypatch.setattr(top_products, "BUCKET", 64)
    table, rows = vectors
    found = top_products.top_products(table, table.filter("vec_id % 50 = 0"))
    found.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert sorted(map(tuple, found.collect())) == best_products(rows)


def test_empty_and_single_vectors(vectors):
    table, _ = vectors
    for few in (table.limit(0), table.filter("vec_id = 50")):
        assert near_vectors.link_vectors(few).count() == few.count()
        assert top_products.top_products(few, few).count() == 0

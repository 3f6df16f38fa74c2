import numpy as np
from pyspark.sql import functions as F

from ledgerwise.llm.nearest import embedding_neighbours, nearest_neighbours
from ledgerwise.llm.vector_copies import near_copies

SCHEMA = "vec_id long, embedding array<float>, component int"


def made_up(rng, spread=(0.02, 0.06, 0.1)):
    rows = [rng.normal(size=24) for _ in range(900)]
    for i in range(0, 300, 10):
        rows += [rows[i] + s * rng.normal(size=24) for s in spread for _ in range(3)]
    rows += [rows[5]] * 40 + [rows[7] + 0.25 * rng.normal(size=24) for _ in range(150)]
    return np.array(rows, dtype=np.float32)


def frame(spark, data, odd=True):
    rows = [(i, [float(x) for x in v], 1) for i, v in enumerate(data)]
    if odd:
        rows += [(90000, None, 1), (90001, [0.0] * 24, 1), (90002, [float("nan")] * 24, 1), (90003, [None] * 24, 1), (90100, [float("inf")] * 24, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def test_neighbours_against_brute_force(spark):
    data = made_up(np.random.default_rng(0))
    got = nearest_neighbours(frame(spark, data), F.col("vec_id") % 10 == 0).toPandas().sort_values(["query_id", "rank"])
    hits = 0
    asked = range(0, len(data), 10)
    for q in asked:
        own = got[got.query_id == q]
        assert own["rank"].tolist() == list(range(1, 11))
        exact = np.sqrt(((data.astype(float) - data[q].astype(float)) ** 2).sum(1))
        assert np.allclose(own.score, exact[own.vec_id], rtol=1e-12)
        exact[q] = np.inf
        best = np.lexsort((np.arange(len(data)), exact))[:10]
        hits += len(set(best) & set(own.vec_id))
        assert list(zip(own.score, own.vec_id)) == sorted(zip(own.score, own.vec_id))
    assert len(got) == 10 * len(asked) and hits >= 0.95 * 10 * len(asked)


def test_recall_on_shared_embeddings(spark, data_root):
    got = embedding_neighbours(spark, f"{data_root}/sf0.1").toPandas()
    rows = spark.read.parquet(f"{data_root}/sf0.1/embeddings.parquet").toPandas()
    data, ids = np.stack(rows.embedding).astype(float), rows.vec_id.to_numpy()
    hits = total = 0
    for q in np.flatnonzero(ids % 100 == 0):
        distance = ((data - data[q]) ** 2).sum(1)
        distance[q] = np.inf
        best = set(ids[np.argsort(distance)[:10]])
        hits, total = hits + len(best & set(got[got.query_id == ids[q]].vec_id)), total + 10
    assert hits >= 0.93 * total


def test_far_vectors_get_all_their_neighbours(spark):
    rng = np.random.default_rng(5)
    data = rng.normal(size=(6000, 16)).astype(np.float32)
    data[::150] = rng.normal(size=(40, 16)) * 40  # far from the others and from each other
    data[75:79] = 500 + rng.normal(size=(4, 16)) * 0.01  # a few that have only each other
    rows = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<float>")
    asked = [*range(0, 6000, 150), *range(75, 79)]
    got = nearest_neighbours(rows, F.col("vec_id").isin(asked)).toPandas()
    assert (got.groupby("query_id").size().reindex(asked) == 10).all()
    data, hits = data.astype(np.float64), 0
    for query, found in got.groupby("query_id"):
        distance = np.sqrt(((data - data[query]) ** 2).sum(1))
        distance[query] = np.inf
        hits += len(set(found.vec_id) & set(np.argsort(distance)[:10]))
    assert hits >= 0.93 * 10 * len(asked)


def test_few_vectors(spark):
    few = frame(spark, np.eye(24, dtype=np.float32)[:3])
    assert [tuple(r)[:3] for r in nearest_neighbours(few, F.col("vec_id") == 0).orderBy("rank").collect()] == [(0, 1, 1), (0, 2, 2)]
    assert nearest_neighbours(few.limit(0), F.lit(True)).count() == 0
    assert near_copies(few.limit(0)).count() == 0


def test_copies_against_brute_force(spark):
    data = made_up(np.random.default_rng(2))
    rows = near_copies(frame(spark, data)).collect()
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in rows}
    own = data.astype(float)
    own /= np.linalg.norm(own, axis=1, keepdims=True)
    links = own @ own.T >= 0.9
    root = np.arange(len(data))
    while True:
        after = np.array([root[row].min() for row in links])
        if (after == root).all():
            break
        root = after
    assert len(rows) == len(data) + 5
    for i in range(len(data)):
        assert got[i] == (links[i].sum() - 1, root[i], root[i] == i), i
    assert all(got[i] == (0, i, True) for i in (90000, 90001, 90002, 90003, 90100))


def test_copies_among_vectors_of_similar_direction(spark):
    rng = np.random.default_rng(0)
    data = rng.normal(size=(6000, 64))
    data[:5000, 0] = 0  # most have a cosine of about 0.8 with each other, and every second one of 600 links with the one before
    for i in range(0, 600, 2):
        data[i + 1] = 0.525 * data[i] + 0.851 * data[i + 1]
    data[:5000, 0] = 2 * np.linalg.norm(data[:5000], axis=1)
    own = data / np.linalg.norm(data, axis=1, keepdims=True)
    a, b = np.nonzero(np.triu(own @ own.T >= 0.9, 1))
    group = near_copies(frame(spark, data, odd=False)).toPandas().set_index("vec_id").component_id
    assert len(a) > 200 and np.mean(group[a].to_numpy() == group[b].to_numpy()) >= 0.995

"""Near vectors against a comparison of all pairs, on vectors made for the test."""

import numpy as np

from aidlens.llm import vector_dedup

SCHEMA = "vec_id long, embedding array<double>, label string, payload long"


def made_vectors(count: int, size: int = 32) -> np.ndarray:
    """Vectors around a few centres, each with a neighbour at an angle of 0 to 0.6."""
    random = np.random.default_rng(5)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    centres = random.normal(size=(20, size))
    first = unit(0.8 * centres[random.integers(0, 20, count // 2)] + random.normal(size=(count // 2, size)))
    aside = random.normal(size=first.shape)
    aside = unit(aside - (aside * first).sum(1, keepdims=True) * first)
    angle = random.uniform(0, 0.6, (count // 2, 1))
    return np.concatenate([first, np.cos(angle) * first + np.sin(angle) * aside])


def test_index_finds_the_links_of_all_pairs(spark):
    vectors = made_vectors(12_000)
    links = np.zeros(len(vectors), int)
    for at in range(0, len(vectors), 2_000):
        links[at : at + 2_000] = (vectors[at : at + 2_000] @ vectors.T >= 0.9).sum(1) - 1
    rows = spark.createDataFrame([(i, v.tolist(), None, 0) for i, v in enumerate(vectors)], SCHEMA)
    found = vector_dedup.near_vectors(rows).orderBy("id").toPandas()
    assert found["id"].tolist() == list(range(len(vectors)))
    assert (found["n_links"] <= links).all()
    assert links.sum() > 5_000 and found["n_links"].sum() >= 0.95 * links.sum()


def test_no_vectors_and_single_ones(spark):
    assert vector_dedup.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = spark.createDataFrame([(7, [1.0, 2.0], "a", 0), (8, None, "a", 0), (9, [], "a", 0)], SCHEMA)
    assert sorted(map(tuple, vector_dedup.near_vectors(rows).collect())) == [(7, 0, 7), (8, 0, 8), (9, 0, 9)]


def test_vectors_of_different_lengths(spark):
    rows = [(1, [1.0, 0.0], "a", 0), (2, [1.0, 0.0, 0.0], "a", 0), (3, [2.0, 0.1], "a", 0), (4, [3.0, 0.1, 0.0], "b", 0)]
    found = vector_dedup.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1), (2, 1, 2), (3, 1, 1), (4, 1, 2)]

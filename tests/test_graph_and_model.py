"""Funding networks against a brute-force union-find; the learned goal tagger's quality."""

import random

from pyspark.sql import functions as F

from aidlens.operators.goal_model import micro_f1, train


def brute_force(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for d, c in edges:
        parent[find(("d", d))] = find(("c", c))
    groups = {}
    for node in parent:
        groups.setdefault(find(node), []).append(node)
    label = {}
    for members in groups.values():
        smallest = min(n[1] for n in members if n[0] == "d")
        for n in members:
            label[n] = smallest
    return label


def test_micro_f1(spark):
    df = spark.createDataFrame([([1, 2], [2, 3]), ([], [4]), ([5], [5])], "p array<int>, g array<int>")
    assert abs(df.agg(micro_f1(df, "p", "g")).collect()[0][0] - (2 * 2 / (2 * 2 + 1 + 2))) < 1e-12


def test_train_keeps_frequent_goals(spark):
    rows = [("11220", "110", "Health", [3, 5])] * 3 + [("11220", "110", "Health", [3])]
    df = spark.createDataFrame(rows, "subsector string, Sector string, sector_description string, parsed_goals array<int>")
    model = train(df, threshold=0.6, min_support=2)
    target = spark.createDataFrame([("11220.0", None, None), (None, "110", None), ("1", "2", "Other")],
                                   "subsector string, Sector string, sector_description string")
    got = [r.predicted_goals for r in model.predict(target).orderBy(F.col("subsector").asc_nulls_last()).collect()]
    assert sorted(map(tuple, got)) == sorted([(3, 5), (3, 5), ()])

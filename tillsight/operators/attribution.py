"""Exact tree SHAP attributions for a fitted gradient-boosted tree model.

The trees are read from the model saved as Parquet (split feature, threshold,
children, leaf value and training cover per node) and broadcast; they are
bounded by the model size. Customers are scored in ``mapInPandas`` batches.
For each tree the path-dependent expectation v(S) is computed for every
subset S of the features that tree splits on, for the whole batch at once:
weights flow down the tree, following the customer's value when the split
feature is in S and the training cover otherwise. Shapley weights over those
subsets give each feature's exact attribution; summed over trees (times the
tree weights) they add up, with the base value, to the model margin.
Spark's boosted classifier outputs probability 1 / (1 + exp(-2 F)), so the
log-odds margin is 2 F and attributions are reported on that scale.
"""

from __future__ import annotations

import math
import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.session import tables_root


@dataclass
class Tree:
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    order: list[int]
    used: list[int]


def load_trees(spark: SparkSession, tree_model: PipelineModel) -> tuple[list[Tree], list[float]]:
    """Read the boosted trees of a pipeline's last stage through its saved Parquet form."""
    gbt = tree_model.stages[-1]
    path = f"{tables_root(spark)}/_models/{uuid.uuid4().hex}"
    gbt.write().overwrite().save(path)
    nodes = spark.read.parquet(os.path.join(path, "data")).select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild",
        "nodeData.rightChild", "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").collect()
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(int(r["treeID"]), []).append(r)
    trees = []
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        feat = np.full(n, -1)
        thr = np.zeros(n)
        left = np.full(n, -1)
        right = np.full(n, -1)
        val = np.zeros(n)
        cov = np.zeros(n)
        for r in rows:
            i = int(r["id"])
            val[i] = float(r["prediction"])
            cov[i] = float(r["impurityStats"][0]) if r["impurityStats"] else 0.0
            if int(r["leftChild"]) >= 0:
                left[i], right[i] = int(r["leftChild"]), int(r["rightChild"])
                feat[i] = int(r["featureIndex"])
                thr[i] = float(r["leftCategoriesOrThreshold"][0])
        order = []
        stack = [0]
        while stack:
            i = stack.pop()
            order.append(i)
            if left[i] >= 0:
                stack.extend([right[i], left[i]])
        used = sorted({int(f) for f in feat if f >= 0})
        trees.append(Tree(feat, thr, left, right, val, cov, order, used))
    return trees, [float(w) for w in gbt.treeWeights]


def _subset_values(tree: Tree, x: np.ndarray) -> np.ndarray:
    """v(S) for every subset S of the tree's used features (bit masks), shape (2^u, m)."""
    u = len(tree.used)
    pos = {f: b for b, f in enumerate(tree.used)}
    masks = np.arange(1 << u)
    m = x.shape[0]
    weights = {0: np.ones((1 << u, m))}
    out = np.zeros((1 << u, m))
    for i in tree.order:
        w = weights.pop(i)
        if tree.left[i] < 0:
            out += w * tree.value[i]
            continue
        f = tree.feature[i]
        in_s = ((masks >> pos[f]) & 1).astype(bool)[:, None]
        go_left = (x[:, f] <= tree.threshold[i])[None, :]
        cov = tree.cover[i]
        pl = tree.cover[tree.left[i]] / cov if cov > 0 else 0.5
        wl = w * np.where(in_s, go_left, pl)
        wr = w * np.where(in_s, ~go_left, 1.0 - pl)
        weights[tree.left[i]] = weights.get(tree.left[i], 0) + wl
        weights[tree.right[i]] = weights.get(tree.right[i], 0) + wr
    return out


def tree_shap(trees: Sequence[Tree], tree_weights: Sequence[float], x: np.ndarray, n_features: int
              ) -> tuple[np.ndarray, float, np.ndarray]:
    """(attributions (m, n_features), base value, margin (m,)) on the model's raw scale."""
    m = x.shape[0]
    phi = np.zeros((m, n_features))
    base = 0.0
    margin = np.zeros(m)
    for tree, tw in zip(trees, tree_weights):
        v = _subset_values(tree, x)
        u = len(tree.used)
        full = (1 << u) - 1
        base += tw * float(v[0, 0]) if m else tw * 0.0
        margin += tw * v[full]
        sizes = np.array([bin(s).count("1") for s in range(1 << u)])
        for b, f in enumerate(tree.used):
            without = np.array([s for s in range(1 << u) if not (s >> b) & 1])
            k = sizes[without]
            coef = np.array([math.factorial(int(s)) * math.factorial(u - int(s) - 1) / math.factorial(u) for s in k])
            phi[:, f] += tw * (coef[:, None] * (v[without | (1 << b)] - v[without])).sum(axis=0)
    return phi, base, margin


def feature_attribution(spark: SparkSession, tree_model: PipelineModel, rows: DataFrame,
                        features: Sequence[str], log_odds_scale: float = 2.0) -> DataFrame:
    """(customer_id, feature, attribution, base_value, margin) for every row and feature."""
    trees, weights = load_trees(spark, tree_model)
    bc = spark.sparkContext.broadcast((trees, weights))
    feats = list(features)
    schema = "customer_id bigint, feature string, attribution double, base_value double, margin double"

    def part(batches):
        ts, ws = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[feats].to_numpy("float64")
            phi, base, margin = tree_shap(ts, ws, x, len(feats))
            ids = pdf["customer_id"].to_numpy()
            yield pd.DataFrame({
                "customer_id": np.repeat(ids, len(feats)),
                "feature": np.tile(np.array(feats, dtype=object), len(ids)),
                "attribution": (phi * log_odds_scale).reshape(-1),
                "base_value": base * log_odds_scale,
                "margin": np.repeat(margin * log_odds_scale, len(feats)),
            })

    return rows.select("customer_id", *[F.col(c).cast("double") for c in feats]).mapInPandas(part, schema)

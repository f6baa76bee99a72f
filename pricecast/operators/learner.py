"""Small tree-ensemble regressors that run inside grouped Spark tasks.

Many markets each need several small fits (folds x candidate settings), so
models are trained inside ``applyInPandas`` groups, one group per fit, and
Spark spreads the groups over the cluster.  A group holds one market's
daily rows, which the calendar bounds (one row per trading day), so a fit
never outgrows a task however many raw quotes exist.

The learner is a histogram gradient-boosting regressor on squared loss
(optionally a random forest built from the same tree grower).  Features
are binned once per fit into at most 32 quantile bins; each tree level sums
targets and weights over (node, feature, bin).  Only the lighter child of a split is
summed: targets are rounded to a small step, so that sums are exact and the other child's
are the parent's less these.  ``fit_together`` grows the next tree of
several models in the same calls.  Each model is the same as if fitted alone.
Missing values form their own bin and always go to the right child.  Models
serialise to a compressed binary form for the registry.
"""

from __future__ import annotations

import io
import json
import sys

import numpy as np
from pyspark import cloudpickle

# Fitting and scoring run in Python workers; ship this module's code with
# the tasks so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

N_BINS = 32

#: Models are fitted together up to so many rows; beyond that the counting outweighs the calls.
ROWS_TOGETHER = 32768
#: A sum of whole weights times this, plus a sum of targets in small steps, is exact in one double up to ``MOST_PACKED``.
PACKED, MOST_PACKED = 2.0 ** 36, 2 ** 15
#: Nodes whose splits are weighed at once, so that their histograms stay in the processor's cache.
NODES_AT_ONCE = 32


def _bin_edges(X: np.ndarray, n_bins: int) -> list[np.ndarray]:
    edges = []
    qs = np.linspace(0, 1, n_bins + 1)[1:-1]
    for j in range(X.shape[1]):
        col = X[:, j]
        col = col[~np.isnan(col)]
        edges.append(np.unique(np.quantile(col, qs)) if col.size else np.array([]))
    return edges


def _binned(X: np.ndarray, edges: list[np.ndarray], missing: int) -> np.ndarray:
    out = np.empty(X.shape, dtype=np.int32)
    for j, e in enumerate(edges):
        col = X[:, j]
        b = np.searchsorted(e, col, side="left")
        b[np.isnan(col)] = missing
        out[:, j] = b
    return out


def _totals(sums, whole):
    """Sums of targets and of weights, which share one number if all weights are whole."""
    if not whole:
        return sums
    weights = np.rint(sums[0] / PACKED)
    return sums[0] - weights * PACKED, weights


def _best_splits(sums, upto, allowed, least, whole, room):
    """The best split of each node from its sums by (node, feature, bin); of equal ones, the first.

    A product with ``upto`` gives running sums over the bins.  ``room`` is overwritten.
    Returns per node the gain, the feature, the bin, and the weight on either side.
    """
    k, (nf, n_bins) = len(least), allowed.shape[1:]
    at = np.arange(k)
    Gt, Ht = (x[:, None, None] for x in _totals(sums[:, :, 0].sum(axis=-1), whole))
    G, H, gain, other = room[:, :k]
    np.matmul(sums[0], upto, out=G)
    if whole:
        np.multiply(G, 1 / PACKED, out=H)
        np.rint(H, out=H)
        G -= np.multiply(H, PACKED, out=gain)
    else:
        np.matmul(sums[1], upto, out=H)
    # GL^2 / HL + GR^2 / HR - Gt^2 / Ht as one fraction
    np.multiply(G, Ht, out=gain)
    gain -= np.multiply(H, Gt, out=other)
    gain *= gain
    np.subtract(Ht, H, out=other)
    if (least > 1).any():
        gain[np.minimum(H, other, out=G) < least[:, None, None]] = 0
    other *= H
    gain /= np.maximum(other, 1.0, out=other)
    gain *= allowed
    gain = gain.reshape(k, -1)
    best = gain.argmax(axis=1)
    left, Ht = H.reshape(k, -1)[at, best], Ht.ravel()
    return gain[at, best] / np.maximum(Ht, 1), best // n_bins, best % n_bins, left, Ht - left


def _grow(codes, by_feature, starts, g, w, unit, allowed, thresholds, max_depth, min_leaf, gains, room):
    """Grow one regression tree for each of several models, level by level, all nodes of a level at once.

    Model ``i`` owns the rows from ``starts[i]`` to ``starts[i + 1]`` of ``codes`` (per row
    and feature, the cell in a node's sums), ``g`` (weighted targets) and ``w`` (weights, in multiples of
    ``unit[i]``), and may split where ``allowed[i]`` is 1.  ``by_feature`` has the cells of the first level, a
    feature in each line.  ``room`` has arrays to overwrite: new ones would cost more than the counting.
    Returns the flat node arrays, each node's model, and the value that every row reaches.
    """
    n_models, nf, n_bins = allowed.shape
    width, rows_of, whole = n_bins + 1, np.diff(starts), bool((unit == 1).all())
    upto = np.triu(np.ones((width, n_bins)))
    # Multiples of a small step add up exactly, so that the sums of a node are those of its parent less its sibling's.
    step = np.maximum(np.add.reduceat(np.abs(g), starts[:-1]), 1e-200) / (PACKED / 2 - rows_of)
    fine = np.rint(g / np.repeat(step, rows_of))
    added = [fine + w * PACKED] if whole else [fine, w]
    least = min_leaf / unit * (1 - 1e-9)
    to_gain = step ** 2 / unit

    size = n_models + 2 * min(n_models * 2 ** max_depth, len(g))
    feature, threshold = np.zeros(size, dtype=np.int64), np.zeros(size)
    cut = np.full(size, nf * width)  # no cell lies beyond it, so the rows of a leaf stay
    left, owner = np.arange(size), np.zeros(size, dtype=np.int64)
    owner[:n_models] = np.arange(n_models)
    node = np.repeat(np.arange(n_models), rows_of)
    flat, first = codes.ravel(), np.arange(len(g)) * nf
    level, n_nodes = np.arange(n_models), n_models
    sums = np.array([[np.bincount(cells, a, n_models * width) for cells in by_feature] for a in added])
    sums = np.ascontiguousarray(sums.reshape(-1, nf, n_models, width).transpose(0, 2, 1, 3))
    for depth in range(max_depth):
        whose = owner[level]
        parts = [_best_splits(sums[:, some], upto, allowed[whose[some]], least[whose[some]], whole, room[0])
                 for some in (slice(lo, lo + NODES_AT_ONCE) for lo in range(0, len(level), NODES_AT_ONCE))]
        best, f, b, w_left, w_right = (np.concatenate(x) for x in zip(*parts))
        best *= to_gain[whose]
        split = np.flatnonzero(best > 1e-12)
        if not len(split):
            break
        nodes, whose, f, b, w_left, w_right = (x[split] for x in (level, whose, f, b, w_left, w_right))
        children = np.arange(n_nodes, n_nodes + 2 * len(nodes), 2)  # left ones; its sibling follows each
        n_nodes += 2 * len(nodes)
        feature[nodes], threshold[nodes], cut[nodes], left[nodes] = f, thresholds[whose, f, b], f * width + b, children
        owner[children] = owner[children + 1] = whose
        np.add.at(gains, (whose, f), best[split])
        node = left[node] + (flat[first + feature[node]] > cut[node])
        # A node lighter than two leaves can't be split.
        going = np.flatnonzero(np.maximum(w_left, w_right) >= 2 * least[whose])
        if depth == max_depth - 1 or not len(going):
            break
        light = (children + (w_right < w_left))[going]
        heavy = 2 * children[going] + 1 - light
        place = np.full(n_nodes, -1)
        place[light] = np.arange(len(light)) * (nf * width)
        at = place[node]
        rows = np.flatnonzero((at >= 0) & (w > 0))
        cells, values = (x[:len(rows)] for x in room[1:])
        cells[:] = np.take(codes, rows, axis=0)
        cells += at[rows, None]
        of_light = np.empty((len(added), len(light), nf, width))
        for a, found in zip(added, of_light):
            values[:] = a[rows, None]
            found.ravel()[:] = np.bincount(cells.ravel(), values.ravel(), found.size)
        again = np.minimum(w_left, w_right)[going] >= 2 * least[whose[going]]
        sums = np.concatenate([sums[:, split[going]] - of_light, of_light[:, again]], axis=1)
        level = np.concatenate([heavy, light[again]])
    G, H = np.bincount(node, g, n_nodes), np.bincount(node, w * np.repeat(unit, rows_of), n_nodes)
    value = np.where(H > 0, G / H, 0.0)
    leaf = cut == nf * width
    feature[leaf] = left[leaf] = -1
    nodes = {"f": feature, "t": threshold, "l": left, "r": np.where(leaf, -1, left + 1)}
    return {k: v[:n_nodes] for k, v in nodes.items()} | {"v": value}, owner[:n_nodes], value[node]


def _by_model(rounds, n_models):
    """The trees of each model, from ``(nodes, owner)`` of every round: node arrays of all its trees, and their sizes."""
    owner = np.concatenate([o for _, o in rounds])
    counts = np.array([np.bincount(o, minlength=n_models) for _, o in rounds])
    # Nodes keep their order within a tree; links count from its first node.
    ranks = []
    for (_, o), c in zip(rounds, counts):
        order = np.argsort(o, kind="stable")
        rank = np.empty(len(o), dtype=np.int64)
        rank[order] = np.arange(len(o)) - np.repeat(np.cumsum(c) - c, c)
        ranks.append(rank)
    link = lambda k: np.concatenate([np.where(t[k] < 0, -1, r[t[k]]) for (t, _), r in zip(rounds, ranks)])
    nodes = {k: np.concatenate([t[k] for t, _ in rounds]) for k in "ftv"} | {k: link(k) for k in "lr"}
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(counts.sum(axis=0))
    return [({k: v[mine] for k, v in nodes.items()}, counts[:, i]) for i, mine in enumerate(np.split(order, ends[:-1]))]


def fit_together(models, data):
    """Fit each of ``models``, alike but for their seeds, to its ``(X, y, weight)`` in ``data``."""
    data = [(np.asarray(X, dtype=float), np.asarray(y, dtype=float), np.ones(len(y)) if w is None else np.asarray(w, dtype=float))
            for X, y, w in data]
    # Sums of few whole weights fit into the numbers that hold those of the targets.
    whole = [len(y) * w.max(initial=1) <= MOST_PACKED and bool((w == np.rint(w)).all()) for _, y, w in data]
    for kind in (True, False):
        alike = [(m, d) for m, d, is_whole in zip(models, data, whole) if is_whole == kind]
        while alike:
            rows = np.cumsum([len(y) for _, (_, y, _) in alike])
            n = max(1, int(np.searchsorted(rows, ROWS_TOGETHER, side="right")))
            _fit_batch(*zip(*alike[:n]), kind)
            alike = alike[n:]


def _fit_batch(models, data, whole):
    p = models[0].params
    n_bins, boost = p["n_bins"], p["kind"] == "boost"
    width = n_bins + 1
    starts = np.cumsum([0] + [len(y) for _, y, _ in data])
    spans = [slice(lo, hi) for lo, hi in zip(starts[:-1], starts[1:])]
    y = np.concatenate([y for _, y, _ in data])
    w = np.concatenate([w for _, _, w in data])
    nf = data[0][0].shape[1]
    by_feature = np.empty((nf, len(y)), dtype=np.int64)
    codes = np.empty((len(y), nf), dtype=np.min_scalar_type(nf * width))
    usable = np.zeros((len(models), nf, n_bins))
    thresholds = np.zeros((len(models), nf, n_bins))
    for i, (X, _, _) in enumerate(data):
        edges = _bin_edges(X, n_bins)
        bins = _binned(X, edges, n_bins)
        by_feature[:, spans[i]] = bins.T + i * width
        codes[spans[i]] = bins + np.arange(nf) * width
        for j, e in enumerate(edges):
            usable[i, j, :len(e)] = 1
            thresholds[i, j, :len(e)] = e
    unit = np.ones(len(models)) if whole else np.array([max(w[s].sum(), 1e-200) / PACKED for s in spans])
    rngs = [np.random.default_rng(m.params["seed"]) for m in models]
    gains = np.zeros((len(models), nf))
    n_cols = max(1, int(round(p["colsample"] * nf)))
    for m, s in zip(models, spans):
        m.base = float(np.average(y[s], weights=w[s])) if boost and w[s].sum() > 0 else 0.0
    pred = np.repeat([m.base for m in models], np.diff(starts))
    in_units = w if whole else np.rint(w / np.repeat(unit, np.diff(starts)))
    allowed = usable
    room = np.empty((4, NODES_AT_ONCE, nf, n_bins)), np.empty(codes.shape, dtype=np.int64), np.empty(codes.shape)
    rounds = []
    for _ in range(p["n_trees"]):
        if boost:
            drawn = [(rng.random(s.stop - s.start) if p["subsample"] < 1 else np.zeros(s.stop - s.start),
                      rng.choice(nf, n_cols, replace=False)) for rng, s in zip(rngs, spans)]
            times = np.concatenate([d for d, _ in drawn]) < p["subsample"]
            target = y - pred
            allowed = np.zeros_like(usable)
            for i, (_, f) in enumerate(drawn):
                allowed[i, f] = usable[i, f]
        else:
            times = np.concatenate([rng.multinomial(n, np.full(n, 1.0 / n)) for rng, n in zip(rngs, np.diff(starts))])  # bootstrap counts
            target = y
        with np.errstate(divide="ignore", invalid="ignore"):  # nodes without rows are left out after the division
            nodes, owner, fitted = _grow(codes, by_feature, starts, target * (w * times), in_units * times, unit, allowed, thresholds,
                                         p["max_depth"], p["min_leaf"], gains, room)
        rounds.append((nodes, owner))
        if boost:
            pred += p["learning_rate"] * fitted
    if rounds:
        for m, (nodes, sizes) in zip(models, _by_model(rounds, len(models))):
            m.nodes, m.sizes = nodes, sizes
    for m, gain in zip(models, gains):
        total = gain.sum()
        m.importances = (gain / total if total > 0 else gain).tolist()


class TreeEnsemble:
    """Boosted trees (``kind='boost'``) or a random forest (``kind='forest'``)."""

    def __init__(self, kind="boost", n_trees=400, max_depth=5, learning_rate=0.03, subsample=0.85,
                 colsample=0.85, min_leaf=1, seed=42, n_bins=N_BINS):
        self.params = dict(kind=kind, n_trees=int(n_trees), max_depth=int(max_depth),
                           learning_rate=float(learning_rate), subsample=float(subsample),
                           colsample=float(colsample), min_leaf=int(min_leaf), seed=int(seed),
                           n_bins=int(n_bins))
        #: Node arrays of all trees, one tree after the other, and each tree's number of nodes.
        self.nodes, self.sizes = {k: np.zeros(0, dtype=float if k in "tv" else np.int64) for k in "ftlrv"}, np.zeros(0, dtype=np.int64)
        self.base, self.importances = 0.0, None

    def fit(self, X, y, weight=None):
        fit_together([self], [(X, y, weight)])
        return self

    def _leaf_values(self, X):
        """The value that each row reaches in each tree, some trees at a time."""
        f, t, l, r, v = (self.nodes[k] for k in "ftlrv")
        first = np.cumsum(self.sizes) - self.sizes
        flat, nf = X.ravel(), X.shape[1]
        step = max(1, 2 ** 15 // max(1, len(X)))
        for lo in range(0, len(first), step):
            root = np.repeat(first[lo:lo + step], len(X))
            row = np.tile(np.arange(len(X)) * nf, len(root) // max(1, len(X)))
            at = root.copy()
            going = np.flatnonzero(f[at] >= 0)
            while going.size:
                here = at[going]
                goes_left = flat[row[going] + f[here]] <= t[here]  # NaN compares False: missing goes right
                here = root[going] + np.where(goes_left, l[here], r[here])
                at[going] = here
                going = going[f[here] >= 0]
            yield from v[at].reshape(-1, len(X))

    def predict(self, X):
        X = np.ascontiguousarray(X, dtype=float)
        if not len(self.sizes) or not len(X):
            return np.full(len(X), self.base)
        if self.params["kind"] == "boost":
            out = np.full(len(X), self.base)
            for values in self._leaf_values(X):
                out += self.params["learning_rate"] * values
            return out
        return np.mean(list(self._leaf_values(X)), axis=0)

    def to_bytes(self) -> bytes:
        """Compressed binary form for the registry: settings as JSON, nodes as arrays.

        Hundreds of trees per model make a text form large; node arrays
        of all trees are concatenated and compressed instead.
        """
        head = json.dumps({"params": self.params, "base": self.base, "importances": self.importances})
        buf = io.BytesIO()
        np.savez_compressed(buf, head=np.frombuffer(head.encode(), dtype=np.uint8), sizes=self.sizes.astype(np.int32),
                            **{k: v.astype(np.float64 if k in "tv" else np.int32) for k, v in self.nodes.items()})
        return buf.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "TreeEnsemble":
        z = np.load(io.BytesIO(bytes(data)))
        head = json.loads(z["head"].tobytes().decode())
        m = cls(**head["params"])
        m.base, m.importances = head["base"], head["importances"]
        m.nodes, m.sizes = {k: z[k] for k in "ftlrv"}, z["sizes"]
        return m

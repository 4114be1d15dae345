"""Near-duplicate embeddings through an inverted multi-index.

Vectors are scaled to length one and cut into halves. Each half has its own
codebook, and a pair of codewords is a cell of the product grid. A vector lives
in the cell of its nearest codewords and looks for neighbours in other cells in
order of cost: how far it lies, squared and summed over both halves, from the
border of the cell. A linked vector cannot lie beyond the link radius, so costs
above it need no visit; how far below it the search may stop is measured first,
by brute force for a bounded set of queries against all vectors, so that the
target recall holds for the mean query and for the mean group of queries. Where
queries with links come from fewer than ``LEAST_GROUPS`` groups, they say too
little and the whole radius is searched. Every pair found is verified by its cosine.

Equal vectors are merged and counted, not compared. Those that live in a cell and
those that visit it are split into pages, each side by its own number, and one
page of each side meets at a time, so the work of a meeting is bounded. Tasks return link counts and a spanning forest.

Vectors are compared within a label. Those with a null label or id, or that are
null, all zero or hold null or non-finite components, link with nothing. Rows
that share a ``vec_id`` count as parts of one vector's name and share a component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.config import ensure_checkpoint_dir
from kgdocs.llm.common import small_side, whole_groups
from kgdocs.operators.components import component_roots

COSINE = 0.93
TARGET_RECALL = 0.99
CODEWORDS = 32
TRAINING_ROWS = 10_000
TEST_QUERIES = 4096
LEAST_GROUPS = 100
PAGE = 4096
_BINS = 256


def _unit(vectors) -> np.ndarray:
    x = np.stack(list(vectors)).astype(np.float64)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _codebook(x: np.ndarray, size: int, rounds: int = 12) -> np.ndarray:
    """K-means centres of the rows of ``x``, from evenly spread first centres."""
    centres = x[np.linspace(0, len(x) - 1, min(size, len(x))).astype(int)].copy()
    for _ in range(rounds):
        near = np.argmin((centres ** 2).sum(1) - 2 * x @ centres.T, axis=1)
        for k in np.unique(near):
            centres[k] = x[near == k].mean(axis=0)
    return np.unique(centres, axis=0)


class MultiIndex:
    """Two codebooks and the cost of looking into a cell."""

    def __init__(self, sample: np.ndarray, codewords: int):
        self.half = sample.shape[1] // 2
        self.books = [_codebook(x, codewords) for x in (sample[:, :self.half], sample[:, self.half:])]
        self.width = len(self.books[1])

    def costs(self, x: np.ndarray) -> list[np.ndarray]:
        """For both halves: squared distance of each vector to the border of each
        codeword's region, 0 for its own."""
        out = []
        for part, book in zip((x[:, :self.half], x[:, self.half:]), self.books):
            far = (part ** 2).sum(1)[:, None] + (book ** 2).sum(1) - 2 * part @ book.T
            own = far.argmin(axis=1)
            apart = np.sqrt(((book[:, None] - book[None]) ** 2).sum(-1))[own]
            gap = (far - far.min(axis=1, keepdims=True)) / np.where(apart > 0, 2 * apart, 1)
            gap[np.arange(len(x)), own] = 0
            out.append(np.maximum(gap, 0) ** 2)
        return out

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.costs(x)
        return a.argmin(axis=1) * self.width + b.argmin(axis=1)

    def visits(self, x: np.ndarray, reach: float) -> list[np.ndarray]:
        """Cells that each vector looks into, up to a cost, cheapest rows first.

        With both halves' codewords sorted by cost, the cells within reach form a
        staircase, walked one codeword of the first half after the other.
        """
        a, b = self.costs(x)
        out = []
        for p, q in zip(a, b):
            rows, columns = np.argsort(p), np.argsort(q)
            rows = rows[:np.searchsorted(p[rows], reach, "right")]
            stairs = np.searchsorted(q[columns], reach - p[rows], "right")
            out.append(np.concatenate([r * self.width + columns[:n] for r, n in zip(rows, stairs)]))
        return out


def _reach(vectors: DataFrame, index: MultiIndex, cosine: float, recall: float) -> float:
    """The least cost at which the target share of true links is found."""
    sample = vectors.orderBy(F.xxhash64("node"), "node").limit(TEST_QUERIES).toArrow().to_pandas()
    queries, labels, nodes = _unit(sample["vector"]), sample["label"].to_numpy(), sample["node"].to_numpy()
    costs, radius = index.costs(queries), 2 - 2 * cosine
    parts = [slice(k, k + 256) for k in range(0, len(queries), 256)]

    def near(part: slice, x: np.ndarray, others: np.ndarray) -> np.ndarray:
        return (queries[part] @ x.T >= cosine) & (labels[part, None] == others)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = np.zeros(len(queries) * _BINS, np.int64)
        for batch in batches:
            if len(batch):
                x = _unit(batch["vector"])
                others, names, cells = batch["label"].to_numpy(), batch["node"].to_numpy(), index.cells(x)
                for part in parts:
                    q, r = np.nonzero(near(part, x, others) & (nodes[part, None] != names))
                    q, cell = q + part.start, cells[r]
                    cost = costs[0][q, cell // index.width] + costs[1][q, cell % index.width]
                    place = np.minimum(cost / radius * _BINS, _BINS - 1).astype(int)
                    np.add.at(count, q * _BINS + place, 1)
        yield pd.DataFrame({"bin": np.flatnonzero(count), "n": count[count > 0]})

    found = vectors.mapInPandas(run, "bin long, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    links = np.zeros(len(queries) * _BINS)
    links[found["bin"]] = found["n"]
    links = links.reshape(-1, _BINS)
    linked = links.any(axis=1)
    # Queries that are linked with each other share the weight of one group.
    group = 1 / np.concatenate([near(part, queries, labels).sum(axis=1) for part in parts]).clip(1)[linked]
    if group.sum() < LEAST_GROUPS:
        return radius
    share = links[linked].cumsum(axis=1) / links[linked].sum(axis=1, keepdims=True)
    enough = np.minimum(share.mean(axis=0), group @ share / group.sum()) >= min(recall, 1 - 1e-9)
    return radius * (int(enough.argmax()) + 1) / _BINS


def _compare(index: MultiIndex, cosine: float, reach: float):
    """Pandas function over rows sorted by task: link counts and forest edges."""

    def group(rows: pd.DataFrame) -> tuple[list, list]:
        visitor = rows["visits"].to_numpy()
        q, h = rows[visitor], rows[~visitor]
        if not len(q) or not len(h):
            return [], []
        x, y = _unit(q["vector"]), _unit(h["vector"])
        names = np.concatenate([q["node"], h["node"]])
        copies_q, copies_h = q["copies"].to_numpy(), h["copies"].to_numpy()
        near = (x @ y.T >= cosine) & (names[:len(q), None] != names[None, len(q):])
        if not near.any():
            return [], []
        # A home vector that does not look into its visitor's cell learns of the link here.
        back, cell = index.costs(y), index.cells(x)
        misses = near & (back[0][:, cell // index.width] + back[1][:, cell % index.width] > reach).T
        counts = np.concatenate([near @ copies_h, copies_q @ misses])
        _, root = np.unique(names, return_inverse=True)
        edges = []
        for i in np.flatnonzero(near.any(axis=1)).tolist():
            j = np.flatnonzero(near[i]) + len(q)
            for k in j[root[j] != root[i]].tolist():
                if root[k] != root[i]:
                    root[root == root[k]] = root[i]
                    edges.append((names[i], names[k]))
        some = counts > 0
        return list(zip(names[some], counts[some])), edges

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows, cuts in whole_groups(batches, "task"):
            counts, edges = [], []
            for s, e in zip(cuts[:-1], cuts[1:]):
                if e - s > 1:
                    c, f = group(rows[s:e])
                    counts += c
                    edges += f
            yield pd.DataFrame({"a": [c[0] for c in counts] + [e[0] for e in edges],
                                "b": pd.array([None] * len(counts) + [e[1] for e in edges], "Int64"),
                                "n": [c[1] for c in counts] + [0] * len(edges)})

    return run


def _meetings(placed: DataFrame, size: int) -> DataFrame:
    """``(task, node, copies, vector, visits)``: in each task, about ``size`` vectors at
    most that live in a cell and as many that visit it. Each pair meets once."""
    side = lambda cell, visits: F.struct(cell.alias("cell"), F.lit(visits).alias("visits"))
    at = F.explode(F.concat(F.array(side(F.col("home"), False)), F.transform("look", lambda c: side(c, True))))
    count = lambda visits: F.ceil(F.count_if(F.col("at.visits") == visits) / size).cast("int")
    cells = (placed.select("label", at.alias("at")).groupBy("label", F.col("at.cell").alias("cell"))
             .agg(count(False).alias("homes"), count(True).alias("guests"))
             .where("homes > 1 or guests > 1").checkpoint())
    rows = (placed.select("label", "node", "copies", "vector", at.alias("at"))
            .select("label", "node", "copies", "vector", "at.*").join(small_side(cells), ["label", "cell"], "left"))
    homes, guests = (F.greatest(F.col(name), F.lit(1)) for name in ("homes", "guests"))  # null: one page
    visits = F.col("visits")
    rows = rows.select("label", "cell", "node", "copies", "vector", "visits",
                       F.pmod(F.xxhash64("node"), F.when(visits, guests).otherwise(homes)).alias("page"),
                       F.explode(F.sequence(F.lit(0), F.when(visits, homes).otherwise(guests) - 1)).alias("other"))
    task = F.xxhash64("label", "cell", F.when(visits, F.col("page")).otherwise(F.col("other")).cast("long"),
                      F.when(visits, F.col("other")).otherwise(F.col("page")).cast("long"))
    return rows.select(task.alias("task"), "node", "copies", "vector", "visits")


def _links(vectors: DataFrame, cosine: float, recall: float, codewords: int) -> DataFrame:
    """Rows ``(a, b, n)``: an edge if ``b`` is given, else ``n`` links of ``a``."""
    sample = vectors.orderBy(F.xxhash64(F.lit(1), "node"), "node").limit(TRAINING_ROWS).toArrow().to_pandas()
    index = MultiIndex(_unit(sample["vector"]), codewords)
    reach = _reach(vectors, index, cosine, recall)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _unit(batch["vector"])
                yield batch.assign(home=index.cells(x), look=index.visits(x, reach))

    placed = vectors.mapInPandas(
        place, "label string, node long, copies long, vector array<double>, home long, look array<long>")
    return (_meetings(placed, PAGE).repartition("task").sortWithinPartitions("task")
            .mapInPandas(_compare(index, cosine, reach), "a long, b long, n long").checkpoint())


def near_duplicates(embeddings: DataFrame, cosine: float = COSINE, recall: float = TARGET_RECALL,
                    codewords: int = CODEWORDS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row ``(vec_id, embedding, label)``."""
    ensure_checkpoint_dir(embeddings.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound = (finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
             & F.col("vec_id").isNotNull())
    # Vectors of different lengths are not comparable, so the length is part of the label.
    rows = embeddings.select("vec_id", F.when(sound, F.concat_ws(" ", F.size("embedding"), "label")).alias("label"),
                             F.when(sound, F.col("embedding").cast("array<double>")).alias("vector"))
    classes = (rows.where(F.col("label").isNotNull()).groupBy("label", "vector")
               .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies")).checkpoint())
    found = None
    for (length,) in classes.select(F.size("vector")).distinct().collect():
        part = _links(classes.where(F.size("vector") == length).select("label", "node", "copies", "vector"),
                      cosine, recall, codewords)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"),
                           F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    counts = found.where("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("n"))
    roots = component_roots(found.where("b is not null").select("a", "b"))
    named = classes.join(counts, "node", "left").join(roots, "node", "left").select(
        "label", "vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return rows.join(named, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"))

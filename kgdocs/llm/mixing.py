"""Mix sources to target weights by balanced sampling (the cube method).

Every source gets a target number of words. Its documents are taken a whole
number of times each, plus once more with an equal fractional probability. The
cube method settles those fractions: it moves the probabilities of three
documents at a time along the direction that changes neither the expected words
nor the expected documents, until one of them reaches 0 or 1. So totals stay
exact while nearly all documents are settled, and at most two documents of each
source remain for a small landing step.

The work is split into a fixed number of blocks by a hash of the document. A block
leaves at most two open documents per source; those meet in fewer blocks, and at
last in one, so no task of the later passes gets more than some 128 of a source.
Random choices come from hashes, so a rerun takes the same documents whatever
the partitioning.

Null sources form one source, weighted last. Null or empty texts have size 0.
Equal rows are separate documents. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kgdocs.config import ensure_checkpoint_dir
from kgdocs.llm.common import n_words, small_side

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
#: Blocks of each pass; every number divides the one before it.
BLOCKS = (4096, 64, 1)
_EPS = 1e-9


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = 1.0,
                   most: float = MOST_REPEATS) -> DataFrame:
    """``(source, source_size, target)`` from rows ``(source, size)``.

    Sources in code point order (null last) take the weights in turn and share
    ``share`` of all sizes by weight. No target exceeds ``most`` times its
    source; what is above is shared again by weight among the others. One row
    per source takes part in the windows.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1)
    full = F.col("source_size") * F.lit(float(most))
    # With sources ordered by the level at which they fill up, the common level
    # is the first one that the sources from there on can all still take.
    by_fill = Window.orderBy(F.col("full") / F.col("weight"), F.col("source").asc_nulls_last())
    before, whole = by_fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    level = ((F.sum("source_size").over(whole) * F.lit(float(share))
              - F.coalesce(F.sum("full").over(before), F.lit(0.0)))
             / (F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    fits = F.col("level") <= F.col("full") / F.col("weight") * (1 + 1e-12)
    common = F.coalesce(F.max(F.when(fits, F.struct(-F.col("nth"), "level"))).over(whole)["level"],
                        F.max(F.col("full") / F.col("weight")).over(whole))
    return (totals.withColumn("weight", weight).withColumn("full", full)
            .withColumn("level", level).withColumn("nth", F.row_number().over(by_fill))
            .withColumn("common", common)
            .select("source", "source_size",
                    F.least("full", F.col("common") * F.col("weight")).alias("target")))


def _move(units: list[list], coin: float) -> None:
    """One flight step: shift the chances ``p`` of two or three units ``[p, size, ...]``
    so that sizes and count stay level in expectation and one chance ends at 0 or 1."""
    x = [u[1] for u in units]
    if len(units) == 3 and not x[0] == x[1] == x[2]:
        way = [x[1] - x[2], x[2] - x[0], x[0] - x[1]]
    else:
        way = [1.0, -1.0, 0.0][: len(units)]
    up = min((1 - u[0]) / d if d > 0 else u[0] / -d for u, d in zip(units, way) if d)
    down = min(u[0] / d if d > 0 else (1 - u[0]) / -d for u, d in zip(units, way) if d)
    step = up if coin * (up + down) < down else -down
    for u, d in zip(units, way):
        p = u[0] + step * d
        u[0] = 0.0 if p < _EPS else 1.0 if p > 1 - _EPS else p


def _land(units: list[list]) -> None:
    """Settle the last one or two units: the outcome nearest in size, then in number."""
    size, count = sum(u[0] * u[1] for u in units), sum(u[0] for u in units)
    outcomes = [[(i >> k) & 1 for k in range(len(units))] for i in range(1 << len(units))]
    best = min(outcomes, key=lambda o: (abs(sum(t * u[1] for t, u in zip(o, units)) - size),
                                        abs(sum(o) - count), o))
    for u, taken in zip(units, best):
        u[0] = float(taken)


def _flight(land: bool):
    """Arrow function over rows sorted by ``_group``: settles ``_p`` within each group."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, open_, held = None, [], {}  # open_: [p, size, (batch number, row)]
        for number, batch in enumerate(batches):
            p = batch.column("_p").to_pylist()
            sizes, coins = batch.column("_size").to_pylist(), batch.column("_coin").to_pylist()
            groups, closed = batch.column("_group").to_pylist(), []
            for row, g in enumerate(groups):
                if g != group:
                    if land and open_:
                        _land(open_)
                    closed += open_
                    group, open_ = g, []
                if not _EPS < p[row] < 1 - _EPS:
                    closed.append([round(p[row]), None, (number, row)])
                    continue
                open_.append([p[row], float(sizes[row]), (number, row)])
                if len(open_) == 3:
                    _move(open_, coins[row])
                    closed += [u for u in open_ if u[0] in (0.0, 1.0)]
                    open_ = [u for u in open_ if u[0] not in (0.0, 1.0)]
            yield from _settled(closed, number, batch, held)
            held |= {u[2]: batch.slice(u[2][1], 1) for u in open_ if u[2][0] == number}
        if land and open_:
            _land(open_)
        yield from _settled(open_, None, None, held)

    return run


def _settled(units: list[list], number, batch, held: dict) -> Iterator[pa.RecordBatch]:
    """The units' rows with their new chance in place of ``_p``."""
    def put(rows, p):
        at = rows.schema.get_field_index("_p")
        return rows.set_column(at, "_p", pa.array(p, pa.float64()))

    for u in units:
        if u[2][0] != number:
            yield put(held.pop(u[2]), [float(u[0])])
    here = sorted((u[2][1], float(u[0])) for u in units if u[2][0] == number)
    if here:
        yield put(batch.take(pa.array([r for r, _ in here])), [p for _, p in here])


def mix(docs: DataFrame, weights: tuple = WEIGHTS, share: float = 1.0,
        most: float = MOST_REPEATS, carry: list[str] | None = None) -> DataFrame:
    """Decide how often the mix takes each document.

    Reads ``doc_id``, ``text`` and ``source``. Returns one row per document:
    ``doc`` (a struct of the ``carry`` columns, all by default), ``size`` and
    ``source_size`` in words, the source's ``target`` and ``copies``.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    names = carry or docs.columns
    # Maps have no hash. Rows equal in all else that is carried are interchangeable.
    hashed = [docs[c] for c, kind in docs.dtypes if c in names and "map<" not in kind]
    rows = docs.select(F.struct(*[docs[c] for c in names]).alias("doc"), docs["doc_id"].alias("_id"),
                       F.xxhash64(docs["doc_id"], *hashed).alias("_tie"), docs["source"].alias("source"),
                       n_words(docs["text"]).alias("_size"))
    targets = source_targets(rows.select("source", F.col("_size").alias("size")),
                             weights, share, most).checkpoint()
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    rate = F.least(rate, F.lit(float(most)))
    to = small_side(targets.withColumnRenamed("source", "_source"))
    rows = (rows.join(to, F.col("source").eqNullSafe(F.col("_source")))
            .withColumn("_whole", F.floor(rate + _EPS))
            .withColumn("_p", F.greatest(rate - F.col("_whole"), F.lit(0.0)))
            .withColumn("_coin", _coin("_id", "_size")))
    still, settled = (F.col("_p") > 0) & (F.col("_p") < 1), None
    for blocks in BLOCKS:
        block = F.pmod("_tie", F.lit(blocks))
        rows = _settle(rows.withColumn("_group", F.xxhash64(block, "source")), land=blocks == 1)
        done = rows.where(~still)
        settled = done if settled is None else settled.unionByName(done)
        rows = rows.where(still)
    return (settled
            .select("doc", F.col("_size").alias("size"), "source_size", "target",
                    (F.col("_whole") + F.col("_p")).cast("long").alias("copies")))


def _coin(*columns: str) -> Column:
    """A number from 0 to 1 that depends on the row alone."""
    return F.pmod(F.xxhash64(F.lit(17), *columns), F.lit(1 << 30)) / float(1 << 30)


def _settle(rows: DataFrame, land: bool) -> DataFrame:
    """Run the flight in each group, long documents first, so that what stays open is short."""
    order = ["_group", F.col("_size").desc(), "_coin", "_id", "_tie"]
    return (rows.repartition("_group").sortWithinPartitions(*order)
            .mapInArrow(_flight(land), rows.schema))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as often as it is taken, columns unchanged."""
    taken = mix(docs, **options).where("copies > 0")
    return (taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("_copy"))
            .select("doc.*"))

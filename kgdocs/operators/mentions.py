"""Find entities that free text mentions by name.

Only words that begin some name are looked at further. For each of them the runs
of words as long as a name with that beginning are hashed out of the text and
joined with the names, so the work follows the text's length. One pass over each
text's matches, in order, then keeps the leftmost longest ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.functions import terms as T
from kgdocs.functions.text import Analyzer
from kgdocs.operators.links import LABEL_PREDICATE

TEXT_PREDICATES = ("http://kb.example/prop/abstract", "http://kb.example/prop/comment")


def entity_names(statements: DataFrame, analyzer: Analyzer) -> DataFrame:
    """``(name, first, n_tokens, entity)``: each name as its words joined by spaces.

    Of entities with the same name the one that most statements link to counts, then
    the least. Names made of stop words alone are left out.
    """
    labels = (statements.where((F.col("predicate") == LABEL_PREDICATE) & F.col("subject").isNotNull()
                               & (F.col("object_kind") == T.LITERAL))
              .select("subject", "object").distinct()
              .where(F.size(analyzer.without_stop_words("object")) > 0)
              .select(F.col("subject").alias("entity"), analyzer.tokens("object").alias("tokens")))
    links = (statements.where(F.col("object_kind") == T.IRI).groupBy(F.col("object").alias("entity"))
             .agg(F.count(F.lit(1)).alias("links")))
    best = F.min(F.struct(-F.coalesce("links", F.lit(0)), "entity"))["entity"]
    return (labels.join(links, "entity", "left").groupBy("tokens").agg(best.alias("entity"))
            .select(F.array_join("tokens", " ").alias("name"), F.get("tokens", F.lit(0)).alias("first"),
                    F.size("tokens").alias("n_tokens"), "entity"))


def _leftmost(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop matches that begin inside an earlier one; rows come by text and position."""
    line, free = None, 0
    for batch in batches:
        keep = []
        for at, position, n in zip(batch["line_id"], batch["position"], batch["n_tokens"]):
            if at != line:
                line, free = at, 0
            keep.append(position >= free)
            if keep[-1]:
                free = position + n
        yield batch[pd.Series(keep, index=batch.index, dtype=bool)]


def entity_mentions(statements: DataFrame, analyzer: Analyzer) -> DataFrame:
    """``(line_id, position, n_tokens, entity)`` of each mention in descriptions;
    positions count the text's words from 1."""
    names = entity_names(statements, analyzer).checkpoint()
    texts = (statements.where(F.col("predicate").isin(*TEXT_PREDICATES) & (F.col("object_kind") == T.LITERAL))
             .select("line_id", analyzer.tokens("object").alias("tokens")))
    lengths = names.groupBy("first").agg(F.collect_set("n_tokens").alias("lengths"))
    starts = (texts.select("line_id", F.posexplode("tokens").alias("at", "first")).join(lengths, "first")
              .select("line_id", "at", F.explode("lengths").alias("n"))
              .groupBy("line_id").agg(F.collect_list(F.struct("at", "n")).alias("starts")))
    run = lambda s: F.struct((s["at"] + 1).cast("long").alias("position"), s["n"].cast("long").alias("n_tokens"),
                             F.array_join(F.slice("tokens", s["at"] + 1, s["n"]), " ").alias("name"))
    fits = lambda s: s["at"] + s["n"] <= F.size("tokens")
    found = (texts.join(starts, "line_id")
             .select("line_id", F.explode(F.transform(F.filter("starts", fits), run)).alias("r"))
             .select("line_id", "r.*").join(names.select("name", "entity"), "name")
             .groupBy("line_id", "position")
             .agg(F.max(F.struct("n_tokens", "entity")).alias("m")).select("line_id", "position", "m.*"))
    return (found.repartition("line_id").sortWithinPartitions("line_id", "position")
            .mapInPandas(_leftmost, "line_id long, position long, n_tokens long, entity string"))

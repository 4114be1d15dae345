"""Documents of real entities, whose several IRIs are merged into one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgdocs.config import stored
from kgdocs.functions import terms as T
from kgdocs.operators import documents as D
from kgdocs.operators import filters
from kgdocs.operators.components import component_roots
from kgdocs.operators.links import REDIRECT_PREDICATE, SAME_AS_PREDICATE


def entity_names(links: DataFrame) -> DataFrame:
    """``(iri, docno)`` for every IRI in an identity link.

    ``links`` has ``(subject, predicate, object)``. IRIs that links connect are one
    entity, named by its least IRI that redirects nowhere, or its least of all.
    """
    moved = (links.where(F.col("predicate") == REDIRECT_PREDICATE)
             .select(F.col("subject").alias("node"), F.lit(True).alias("moved")).distinct())
    nodes = component_roots(links.select("subject", "object")).join(moved, "node", "left")
    names = nodes.groupBy("component").agg(
        F.coalesce(F.min(F.when(F.col("moved").isNull(), F.col("node"))), F.min("node")).alias("docno"))
    return nodes.join(names, "component").select(F.col("node").alias("iri"), "docno").checkpoint()


def canonical_documents(statements: DataFrame) -> DataFrame:
    """Fielded documents ``(docno, title, content, aliases)``, one per real entity.

    Subjects and IRI objects are replaced by their entity's name, and the identity
    links themselves are left out. ``aliases`` lists the entity's other IRIs.
    The statements are stored before any filter, so that each line is parsed just once.
    """
    s = filters.keep_complete(stored(statements))
    is_link = ((F.col("object_kind") == T.IRI)
               & F.col("predicate").isin(REDIRECT_PREDICATE, SAME_AS_PREDICATE))
    names = entity_names(s.where(is_link))
    subjects = names.select(F.col("iri").alias("subject"), F.col("docno").alias("_subject"))
    objects = names.select(F.col("iri").alias("object"), F.col("docno").alias("_object"))
    # Only IRIs are looked up: literals, which hold most of the text, stay out of that join.
    rest, is_iri = s.where(~is_link), F.col("object_kind").eqNullSafe(T.IRI)
    named = (rest.where(is_iri).join(objects, "object", "left")
             .withColumn("object", F.coalesce("_object", "object")).select(*rest.columns))
    merged = (rest.where(~is_iri).unionByName(named).join(subjects, "subject", "left")
              .withColumn("subject", F.coalesce("_subject", "subject")).select(*rest.columns))
    aliases = (names.where("iri != docno").groupBy("docno")
               .agg(F.sort_array(F.collect_list("iri")).alias("aliases")))
    return (D.fielded_documents(merged).join(aliases, "docno", "left")
            .select("docno", "title", "content",
                    F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases")))

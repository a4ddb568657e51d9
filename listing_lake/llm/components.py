"""Connected components of links between rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listing_lake.llm.tables import drop, saved


def connected(links: DataFrame) -> DataFrame:
    """Smallest id that each linked id reaches: ``id``, ``component``.  ``links`` has ``a`` and ``b``
    and is read in each pass, so it should be a written table.

    Every id points to the smallest id that it or a neighbour points to, then to where that one points, so the
    distance covered doubles with each pass.  Links and labels stay distributed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other")
    labels = saved(both.groupBy("id").agg(F.min("other").alias("m")).select(
        "id", F.least("id", "m").alias("component"), F.lit(True).alias("moved")))
    while not labels.where("moved").isEmpty():
        pointed = labels.select(F.col("id").alias("other"), F.col("component").alias("theirs"))
        nearer = both.join(pointed, "other").groupBy("id").agg(F.min("theirs").alias("theirs"))
        stepped = labels.join(nearer, "id").select("id", F.least("component", "theirs").alias("to"), "component")
        jump = stepped.select(F.col("id").alias("to"), F.col("to").alias("further"))
        labels = saved(stepped.join(jump, "to").select(
            "id", F.least("to", "further").alias("component"),
            (F.least("to", "further") < F.col("component")).alias("moved")), labels)
    return labels


def components_within_groups(entries: DataFrame, possible: Callable[[Column], Column],
                             linked: Callable[[DataFrame], DataFrame]) -> DataFrame | None:
    """Smallest id that each linked id reaches, where only members of one group can link; None without any link.

    ``entries`` has ``key`` (the group), ``id`` and columns on the member; an id can stand in many groups.  ``possible``
    tells from an entry's columns and another's (a struct) whether the two can link at all, ``linked`` gives a saved
    table of those of the pairs ``a``, ``b`` that link.

    Members of a group are not all compared with each other.  In each round, every group compares its members with one
    of them, the hub, and the hub leaves the group.  The first hub is the one that is largest by its columns after the
    key.  Members of one component need no further comparison, so later hubs come from the group's smallest component,
    which leaves the group soon.  Once the pairs of different components that the first round leaves are no more than a
    few for each entry, all of them are compared; that number grows with each round, so a few rounds suffice.
    """
    columns = [c for c in entries.columns if c != "key"]
    entries = saved(entries.withColumn("component", F.col("id")))
    few = 8 * entries.count()
    member = F.struct(*columns, "component")
    budget, tables, known, labels = 0, [], 0, None
    while True:
        groups = saved(
            entries.groupBy("key", "component").agg(F.count(F.lit(1)).alias("m"), F.max(member).alias("hub"))
            .groupBy("key").agg(F.sum("m").alias("m"), F.sum(F.col("m") * F.col("m")).alias("inside"),
                                F.max(F.struct(-F.col("m"), "hub")).alias("smallest"),
                                F.max(F.struct("m", "component")).alias("largest"))
            .where("m * m > inside")
            .select("key", "smallest.hub", F.col("largest.component").alias("largest"),
                    ((F.col("m") * F.col("m") - F.col("inside")) / 2).alias("pairs")))
        left = groups.agg(F.sum("pairs")).first()[0]
        if not left:
            drop(entries, groups)
            break
        met = entries.join(groups.drop("pairs"), "key")
        if left <= budget:
            # All members of a group meet those outside its largest component, so copies in there never meet each other.
            others = met.where("component <> largest").select("key", member.alias("hub"))
            met = met.drop("hub").join(others, "key")
        pairs = met.where((F.col("component") != F.col("hub.component")) & possible(F.col("hub")))
        # Where the pairs are few, their known size lets Spark send them to what ``linked`` joins them with.
        pairs = saved(pairs.select(F.least("id", "hub.id").alias("a"), F.greatest("id", "hub.id").alias("b")).distinct())
        tables.append(linked(pairs))
        drop(pairs)
        if left <= budget:
            drop(entries, groups)
            break
        new = tables[-1].count()
        rest = met.where(F.col("id") != F.col("hub.id")).drop("hub", "largest")
        if 10 * new > known:  # a few links more would spare hardly any comparison
            labels = connected(_union(tables))
            rest = (rest.drop("component").join(labels.drop("moved"), "id", "left")
                    .withColumn("component", F.coalesce("component", "id")))
        entries = saved(rest, entries, groups, labels)
        known += new
        budget = max(few, 4 * budget)
    if not tables:
        return None
    components = connected(_union(tables))
    drop(*tables)
    return components.drop("moved")


def _union(tables: list[DataFrame]) -> DataFrame:
    out = tables[0]
    for table in tables[1:]:
        out = out.union(table)
    return out


def reached(rows: DataFrame, classes: DataFrame, components: DataFrame | None) -> DataFrame:
    """Smallest ``doc_id`` that each row reaches: ``doc_id`` and ``component_id``.

    ``rows`` has ``doc_id`` and ``digest``, ``classes`` the smallest id (``id``) of each digest, and ``components`` the
    components of those ids.
    """
    same = rows.select("doc_id", "digest").join(classes, "digest")
    if components is not None:
        same = same.join(components, "id", "left").withColumn("id", F.coalesce("component", "id"))
    return same.groupBy("doc_id").agg(F.min("id").alias("component_id"))

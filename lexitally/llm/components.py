"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.llm.scratch import stored

#: A task writes up to this many links of a round, so that few links don't end in many tiny files.
LINKS_A_TASK = 1 << 19


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (two bigint columns), the component being its smallest node.

    A large-star step connects each node's larger neighbours to its smallest
    one, a small-star step does so for the smaller neighbours; the number of
    links never grows. Rounds end when only stars are left, each around its
    smallest node, after about the logarithm of the longest path. Each round is
    written to the shared folder. Links with a null end, and links of a node to
    itself, are ignored.
    """
    a, b = links.columns
    cores = links.sparkSession.sparkContext.defaultParallelism
    found = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    found = stored(found, "links")
    while True:
        both = found.union(found.select("v", "u"))
        nodes = both.groupBy("u").agg(F.min("v").alias("m"), F.count("v").alias("n"))
        ends, between = nodes.agg(F.sum("n"), F.count_if(F.expr("m < u and n > 1"))).first()
        if not between:
            break
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = large.join(large.groupBy("u").agg(F.min("v").alias("m")), "u")
        small = small.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        found = stored(small.coalesce(max(cores, ends // 2 // LINKS_A_TASK)), "links")
    roots = found.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return found.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

"""Connected components over memberships (codes linked through shared groups or pairs).

A hypergraph: each edge id (a group, or a pair) links all nodes that carry
it. Every round, each edge takes the smallest label of its nodes and each
node the smallest label of its edges. A node also hands that label to the
node its old label names, so that whole trees hook onto smaller ones, and
then takes its label's own label (pointer jumping). Rounds go on until no
label changes; long chains settle in a few rounds, whatever the order of
their nodes. The label table is checkpointed every round, so the plan does
not grow. A huge group is aggregated like any other key, never gathered in
one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listingflow.plans.storage import require_checkpoint_dir, settled


def components(links: DataFrame, node: str = "node", edge: str = "edge") -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``links`` has one row per (node, edge) incidence; duplicates are harmless.
    The driver only sees one flag per round.
    """
    require_checkpoint_dir(links.sparkSession)
    inc = links.select(F.col(node).alias("_n"), F.col(edge).alias("_e")).distinct()
    inc, _ = settled(inc)
    labels = inc.select("_n").distinct().withColumn("_l", F.col("_n"))
    changed = True
    while changed:
        labels, changed = _round(inc, labels)
    return labels.select(F.col("_n").alias(node), F.col("_l").alias("component"))


def _round(inc: DataFrame, labels: DataFrame) -> tuple[DataFrame, bool]:
    """Labels after one round of hooking and jumping, and whether any changed."""
    labelled = inc.join(labels, "_n")
    edge_labels = labelled.groupBy("_e").agg(F.min("_l").alias("_el"))
    own = F.struct("_n", F.least("_l", "_el").alias("_offer"), F.col("_l").alias("_old"))
    handed = F.struct(F.col("_l").alias("_n"), F.col("_el").alias("_offer"), F.lit(None).cast(labels.schema["_l"].dataType).alias("_old"))
    offers = labelled.join(edge_labels, "_e").select(F.inline(F.when(F.col("_el") < F.col("_l"), F.array(own, handed)).otherwise(F.array(own))))
    hooked = offers.groupBy("_n").agg(F.min("_offer").alias("_l"), F.max("_old").alias("_old"))
    # Labels are nodes of the same component and only decrease, so taking the
    # label's label keeps the fixed point. A popular label is a skewed join key;
    # the other side holds one row per label, and the adaptive planner splits it.
    parents = hooked.select(F.col("_n").alias("_l"), F.col("_l").alias("_above"))
    new = hooked.join(parents, "_l", "left").select("_n", F.least("_l", F.coalesce("_above", "_l")).alias("_l"), "_old")
    new, changed = settled(new, F.col("_l") < F.col("_old"))
    return new.select("_n", "_l"), changed > 0


def merged_duplicate_groups(distinct_members: DataFrame) -> DataFrame:
    """Codes of groups that share a code, merged into clusters (transitive closure).

    One row per code: the cluster's smallest code, its number of codes and
    its number of groups.
    """
    links = distinct_members.select(F.col("property_code").alias("node"),
                                    F.col("duplicate_group_id").alias("edge"))
    comp = components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    groups = (links.join(comp, "node").select("component", "edge").distinct()
              .groupBy("component").agg(F.count(F.lit(1)).alias("component_groups")))
    return (comp.join(sizes, "component").join(groups, "component")
            .select(F.col("node").alias("property_code"), F.col("component").alias("component_id"),
                    "component_size", "component_groups"))


def suggested_duplicate_clusters(pairs: DataFrame) -> DataFrame:
    """Clusters of codes linked by open candidate pairs, for reviewing whole suggested groups.

    One row per code: the cluster's smallest code, its number of codes and
    the number of pairs inside it.
    """
    pair_id = F.struct("first_duplicate", "second_duplicate")
    keyed = pairs.select("first_duplicate", "second_duplicate").distinct()
    links = (keyed.select(F.col("first_duplicate").alias("node"), pair_id.alias("edge"))
             .unionByName(keyed.select(F.col("second_duplicate").alias("node"), pair_id.alias("edge"))))
    comp = components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    inside = (keyed.join(comp.select(F.col("node").alias("first_duplicate"), "component"),
                         "first_duplicate")
              .groupBy("component").agg(F.count(F.lit(1)).alias("cluster_pairs")))
    return (comp.join(sizes, "component").join(inside, "component")
            .select(F.col("node").alias("property_code"), F.col("component").alias("cluster_id"),
                    "cluster_size", "cluster_pairs"))

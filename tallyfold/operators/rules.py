"""Association rule mining, rule-based basket suggestions and the rule network graph."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    array_remove,
    col,
    count,
    explode,
    forall,
    get,
    lit,
    size,
)

from tallyfold import defaults
from tallyfold.checkpoints import checkpoint
from tallyfold.operators.baskets import build_mining_baskets
from tallyfold.operators.components import connected_components
from tallyfold.operators.itemsets import frequent_itemsets
from tallyfold.operators.joins import join_lookup, join_null_safe
from tallyfold.operators.ordering import with_row_number

# Colour group and radius used for every node in the network visualisation.
NODE_GROUP = "1"
NODE_SIZE = 20


def association_rules(
    itemsets: DataFrame,
    min_confidence: float = defaults.MIN_CONFIDENCE,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Generate ``antecedent`` -> ``consequent`` rules from the full set of frequent itemsets.

    ``freq`` and ``support`` refer to baskets containing both sides. ``confidence`` is ``freq``
    divided by the antecedent's frequency, and ``lift`` is ``confidence`` divided by the
    consequent's support.
    """
    candidate_rules = (
        itemsets.filter(size("items") > 1)
        .withColumn("consequent", explode("items"))
        .withColumn("antecedent", array_remove("items", col("consequent")))
    )
    antecedents = itemsets.select(
        *by, col("items").alias("antecedent"), col("freq").alias("antecedent_freq")
    )
    consequents = itemsets.filter(size("items") == 1).select(
        *by,
        get("items", 0).alias("consequent"),
        col("support").alias("consequent_support"),
    )
    rules = (
        join_null_safe(candidate_rules, antecedents, [*by, "antecedent"])
        .withColumn("confidence", col("freq") / col("antecedent_freq"))
        .filter(col("confidence") >= min_confidence)
    )
    lift = (col("confidence") / col("consequent_support")).alias("lift")
    return join_null_safe(rules, consequents, [*by, "consequent"]).select(
        *by, "antecedent", "consequent", "freq", "confidence", "support", lift
    )


def mine_country_pair_rules(
    lines: DataFrame,
    min_support: float = defaults.MIN_SUPPORT,
    min_confidence: float = defaults.MIN_CONFIDENCE,
    min_freq: int = 5,
) -> DataFrame:
    """Mine product pair rules per country; ``min_freq`` limits spurious rules in small markets."""
    by = ["country"]
    baskets = build_mining_baskets(lines, min_support, by=by, min_freq=min_freq)
    itemsets = frequent_itemsets(
        baskets, min_support, by=by, min_freq=min_freq, max_size=2
    )
    return association_rules(itemsets, min_confidence, by=by).select(
        "country",
        get("antecedent", 0).alias("antecedent"),
        "consequent",
        "freq",
        "confidence",
    )


def suggest_basket_items(baskets: DataFrame, rules: DataFrame) -> DataFrame:
    """Suggest items missing from each basket, with the matching rule count and maximum confidence.

    The first antecedent item is the join key, so a rule is checked only against baskets that
    contain that item.
    """
    keyed_rules = rules.select(
        get("antecedent", 0).alias("item"), "antecedent", "consequent", "confidence"
    )
    basket_items = baskets.select("invoice_no", "items", explode("items").alias("item"))
    return (
        join_lookup(basket_items, keyed_rules, ["item"])
        .filter(~array_contains("items", col("consequent")))
        .filter(forall("antecedent", lambda item: array_contains("items", item)))
        .groupBy("invoice_no", col("consequent").alias("suggestion"))
        .agg(count("*").alias("n_rules"), F.max("confidence").alias("confidence"))
    )


def _format_rule_labels(rules: DataFrame) -> DataFrame:
    return rules.select(
        array_join("antecedent", " + ").alias("antecedent"), "consequent", "confidence"
    )


def rule_nodes(rules: DataFrame) -> DataFrame:
    """Build one node per distinct antecedent or consequent.

    ``row_id`` is zero-based and assigned in ``name`` order.
    """
    node_name = explode(array("antecedent", "consequent")).alias("name")
    return with_row_number(
        _format_rule_labels(rules).select(node_name).distinct(), ["name"]
    ).select(
        "name",
        lit(NODE_GROUP).alias("node_group"),
        (col("sort_position") - 1).alias("row_id"),
        lit(NODE_SIZE).alias("node_size"),
    )


def rule_edges(rules: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build one directed edge per rule, with the labels and node IDs of both endpoints."""

    def select_node_ids(side: str) -> DataFrame:
        return nodes.select(
            col("name").alias(side), col("row_id").alias(f"{side}_row_id")
        )

    return (
        _format_rule_labels(rules)
        .join(select_node_ids("antecedent"), "antecedent")
        .join(select_node_ids("consequent"), "consequent")
        .select(
            "antecedent",
            "consequent",
            "confidence",
            "antecedent_row_id",
            "consequent_row_id",
        )
    )


def find_rule_network_clusters(rules: DataFrame) -> DataFrame:
    """Return each node with its connected component's label (minimum node name) and size."""
    components = connected_components(
        checkpoint(_format_rule_labels(rules)), "antecedent", "consequent"
    )
    component_sizes = components.groupBy("component").agg(
        count("*").alias("cluster_size")
    )
    return components.join(component_sizes, "component").select(
        col("node").alias("name"),
        col("component").alias("cluster_name"),
        "cluster_size",
    )

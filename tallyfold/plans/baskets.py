"""Market basket analysis queries."""

from pyspark.sql import DataFrame, SparkSession

from tallyfold.checkpoints import checkpoint
from tallyfold.defaults import MIN_CONFIDENCE, MIN_SUPPORT
from tallyfold.jobs.stages import Stages
from tallyfold.operators import baskets, itemsets, rules
from tallyfold.operators.products import resolve_product_names
from tallyfold.plans import inputs


def _load_mining_baskets(
    spark: SparkSession, data_dir: str, min_support: float
) -> DataFrame:
    return baskets.build_mining_baskets(inputs.goods(spark, data_dir), min_support)


def _mine_itemsets(spark: SparkSession, data_dir: str, min_support: float) -> DataFrame:
    return itemsets.frequent_itemsets(
        _load_mining_baskets(spark, data_dir, min_support), min_support
    )


def invoice_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one basket of merchandise names per invoice number."""
    merchandise = inputs.goods(spark, data_dir)
    return baskets.build_invoice_baskets(
        merchandise, resolve_product_names(merchandise)
    )


def frequent_itemsets(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Return all product itemsets that meet ``min_support``."""
    return _mine_itemsets(spark, data_dir, min_support).drop("support")


def itemset_report(
    spark: SparkSession, data_dir: str, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Format frequent multi-product itemsets as labels and flag the top 20 for a word cloud."""
    return itemsets.build_itemset_report(_mine_itemsets(spark, data_dir, min_support))


def approx_frequent_pairs(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    max_error: float = 0.002,
) -> DataFrame:
    """Estimate frequent product pairs in a single pass over the baskets."""
    pruned_baskets = _load_mining_baskets(spark, data_dir, min_support)
    return itemsets.approx_frequent_pairs(pruned_baskets, min_support, max_error)


def association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine association rules with their confidence, support and lift."""
    mined_itemsets = _mine_itemsets(spark, data_dir, min_support)
    return rules.association_rules(mined_itemsets, min_confidence).drop("freq")


def rule_nodes(spark: SparkSession, data_dir: str, **thresholds: float) -> DataFrame:
    """Return the nodes of the rule network.

    ``thresholds`` are passed to ``association_rules``.
    """
    return rules.rule_nodes(association_rules(spark, data_dir, **thresholds))


def basket_rule_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    **thresholds: float
) -> DataFrame:
    """Build the directed rule network and return one edge per rule, with node IDs.

    Nodes and edges are stored and registered for SQL queries as ``rule_nodes`` and ``rule_edges``.
    ``thresholds`` are passed to ``association_rules``.
    """
    mined_rules = checkpoint(association_rules(spark, data_dir, **thresholds))
    stage_store = Stages(spark, output_dir)
    nodes = stage_store.replace("rule_nodes", rules.rule_nodes(mined_rules))
    return stage_store.replace("rule_edges", rules.rule_edges(mined_rules, nodes))


def rule_network_clusters(
    spark: SparkSession, data_dir: str, **thresholds: float
) -> DataFrame:
    """Find the connected components of the rule network.

    ``thresholds`` are passed to ``association_rules``.
    """
    return rules.find_rule_network_clusters(
        association_rules(spark, data_dir, **thresholds)
    )


def basket_suggestions(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Suggest additional products for each basket using association rules."""
    pruned_baskets = checkpoint(_load_mining_baskets(spark, data_dir, min_support))
    mined_itemsets = itemsets.frequent_itemsets(pruned_baskets, min_support)
    return rules.suggest_basket_items(
        pruned_baskets, rules.association_rules(mined_itemsets, min_confidence)
    )


def country_pair_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Mine product-pair rules per country, so the domestic market does not dominate the results."""
    return rules.mine_country_pair_rules(
        inputs.goods(spark, data_dir), min_support, min_confidence
    )

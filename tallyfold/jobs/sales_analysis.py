"""End-to-end sales analysis job: base tables, reports, association rules and recommendations."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tallyfold import defaults
from tallyfold.functions.sales import MONEY_TYPE, line_amount
from tallyfold.jobs.stages import Stages, run_concurrently
from tallyfold.operators import (
    baskets,
    countries,
    customers,
    invoices,
    itemsets,
    product_sales,
    products,
    profiling,
    ratings,
    recommendations,
    rules,
)
from tallyfold.operators.cleaning import (
    clean_lines,
    filter_merchandise,
    filter_valid_sales,
)
from tallyfold.operators.factors import fit_factors
from tallyfold.sources.tables import INVOICE_LINES_SCHEMA, check_schema
from tallyfold.tuning import estimate_input_bytes, use_small_row_groups, use_small_tasks


@dataclass(frozen=True)
class SalesSettings:
    """Sales analysis parameters; see ``tallyfold.defaults`` and ``fit_factors``."""

    cancelled_invoices: Sequence[str] = defaults.CANCELLED_INVOICES
    country_aliases: Mapping[str, str] = field(
        default_factory=defaults.COUNTRY_ALIASES.copy
    )
    fee_codes: Sequence[str] = defaults.FEE_CODES
    ties: products.TieStrategy = "keep"
    suspicious_amounts: Sequence[str] = defaults.SUSPICIOUS_AMOUNTS
    lookup_families: Sequence[str] = defaults.LOOKUP_FAMILIES
    lookup_codes: Sequence[str] = defaults.LOOKUP_CODES
    min_support: float = defaults.MIN_SUPPORT
    min_confidence: float = defaults.MIN_CONFIDENCE
    n_recommendations: int = defaults.NUM_RECOMMENDATIONS
    seed: int = defaults.SEED
    als_blocks: int | None = None


@dataclass(frozen=True)
class _BaseTables:
    """Materialized tables shared by the downstream stages."""

    lines: DataFrame
    invoices: DataFrame
    description_counts: DataFrame
    code_totals: DataFrame
    purchases: DataFrame
    basket_count: DataFrame
    products: DataFrame
    itemsets: DataFrame


def run_sales_analysis(
    raw_lines: DataFrame,
    output_dir: str | None,
    settings: SalesSettings | None = None,
    world: DataFrame | None = None,
) -> DataFrame:
    """Write all results to ``output_dir`` and return a ledger of row counts and amounts by stage.

    The raw lines are read once, and nearly all reports are built from materialized aggregates. A
    rerun builds only the incomplete tables. If a ``world`` table of countries is provided, the
    revenue map is also written.
    """
    settings = settings or SalesSettings()
    stages = Stages(raw_lines.sparkSession, output_dir, asdict(settings), raw_lines)
    base = _store_base_tables(
        stages, check_schema(raw_lines, INVOICE_LINES_SCHEMA), settings
    )
    *_, ledger = run_concurrently(
        stages.spark,
        lambda: stages.build_once(
            "recommendations", lambda: _recommend(base, settings)
        ),
        lambda: _write_association_rules(stages, base, settings),
        lambda: _write_product_reports(stages, base, settings),
        lambda: _write_invoice_reports(stages, base, settings, world),
        lambda: stages.build_once(
            "sales_ledger", lambda: _build_ledger(base, settings)
        ),
    )
    return ledger


def _store_base_tables(
    stages: Stages, raw_lines: DataFrame, settings: SalesSettings
) -> _BaseTables:
    # These tables depend only on the cleaning rules, so they are reused when other settings change.
    cleaning_rules = {
        "cancelled_invoices": settings.cancelled_invoices,
        "country_aliases": settings.country_aliases,
    }
    base_settings = {**cleaning_rules, "fee_codes": settings.fee_codes}
    base_stages = Stages(stages.spark, stages.output_dir, base_settings, raw_lines)
    with use_small_row_groups(stages.spark):
        lines = base_stages.build_once(
            "lines", lambda: clean_lines(raw_lines, **cleaning_rules)
        )
    valid_lines = filter_valid_sales(lines)
    merchandise = filter_merchandise(valid_lines, settings.fee_codes)
    # These aggregates reduce many lines to one narrow row, so normal-sized tasks shuffle less.
    counts = base_stages.build_all(
        description_counts=lambda: products.description_counts(valid_lines),
        code_totals=lambda: product_sales.code_totals(valid_lines, by_group=True),
        basket_count=lambda: baskets.basket_count(merchandise),
    )
    names = products.get_most_frequent_descriptions(
        counts["description_counts"], settings.ties
    )
    with use_small_tasks(stages.spark, estimate_input_bytes(lines)):
        itemsets_df, invoices_df, purchases_df, products_df = run_concurrently(
            stages.spark,
            lambda: stages.build_once(
                "frequent_itemsets",
                lambda: _mine_itemsets(merchandise, counts, settings),
            ),
            lambda: base_stages.build_once(
                "invoices", lambda: invoices.aggregate_invoices(lines)
            ),
            lambda: base_stages.build_once(
                "purchases", lambda: ratings.purchases(merchandise)
            ),
            lambda: stages.build_once("products", lambda: names),
        )
    return _BaseTables(
        lines,
        invoices_df,
        purchases=purchases_df,
        products=products_df,
        itemsets=itemsets_df,
        **counts
    )


def _mine_itemsets(
    merchandise: DataFrame, counts: Mapping[str, DataFrame], settings: SalesSettings
) -> DataFrame:
    description_counts = filter_merchandise(
        counts["description_counts"], settings.fee_codes
    )
    line_counts = baskets.LineCounts(description_counts, counts["basket_count"])
    pruned_baskets = baskets.build_mining_baskets(
        merchandise, settings.min_support, ties=settings.ties, counts=line_counts
    )
    return itemsets.frequent_itemsets(pruned_baskets, settings.min_support)


def _write_invoice_reports(
    stages: Stages, base: _BaseTables, settings: SalesSettings, world: DataFrame | None
) -> None:
    all_invoices = base.invoices
    valid_invoices = filter_valid_sales(base.invoices)
    reports = stages.build_all(
        line_profile=lambda: profiling.line_profile(base.lines),
        line_sample=lambda: profiling.sample_rows(base.lines, seed=settings.seed),
        invoice_key_check=lambda: invoices.invoice_key_check(all_invoices),
        split_invoices=lambda: invoices.find_split_invoices(all_invoices),
        invoice_type_summary=lambda: invoices.summarize_invoice_types(all_invoices),
        largest_cancellations=lambda: invoices.largest_cancellations(all_invoices),
        cancellation_matches=lambda: invoices.match_cancellations(all_invoices),
        invoices_by_amount=lambda: invoices.filter_invoices_by_amount(
            all_invoices, settings.suspicious_amounts
        ),
        line_item_histogram=lambda: customers.compute_line_item_histogram(
            valid_invoices
        ),
        customer_group_summary=lambda: customers.summarize_customer_groups(
            valid_invoices
        ),
        purchase_frequency=lambda: customers.compute_purchase_frequency(valid_invoices),
        purchase_frequency_bands=lambda: customers.bucket_purchase_frequency(
            valid_invoices
        ),
        top_customers=lambda: customers.top_customers(valid_invoices),
        revenue_by_country=lambda: countries.revenue_by_country(
            valid_invoices, "invoice_amount"
        ),
    )
    if world is not None:
        revenue = reports["revenue_by_country"]
        stages.build_once("revenue_map", lambda: countries.revenue_map(revenue, world))


def _write_product_reports(
    stages: Stages, base: _BaseTables, settings: SalesSettings
) -> None:
    names, totals = base.products, base.code_totals
    merchandise_totals = filter_merchandise(totals, settings.fee_codes)
    families = settings.lookup_families
    codes = settings.lookup_codes
    sales = stages.build_all(
        product_sales=lambda: product_sales.product_sales(merchandise_totals, names),
        description_conflicts=lambda: products.find_description_conflicts(
            base.description_counts
        ),
        product_catalog=lambda: products.build_product_catalog(names),
        product_lookup=lambda: products.look_up_products(names, families, codes),
        product_type_counts=lambda: products.count_products_by_type(names),
        product_type_revenue=lambda: product_sales.aggregate_revenue_by_product_type(
            totals, names
        ),
        top_products=lambda: product_sales.get_top_products(totals, names),
        top_products_by_group=lambda: product_sales.get_top_products_by_group(
            merchandise_totals, names
        ),
    )["product_sales"]
    stages.build_once("revenue_pareto", lambda: product_sales.revenue_pareto(sales))


def _write_association_rules(
    stages: Stages, base: _BaseTables, settings: SalesSettings
) -> None:
    itemsets_df = base.itemsets
    rules_df = stages.build_all(
        association_rules=lambda: rules.association_rules(
            itemsets_df, settings.min_confidence
        ),
        itemset_report=lambda: itemsets.build_itemset_report(itemsets_df),
    )["association_rules"]
    nodes = stages.build_once("rule_nodes", lambda: rules.rule_nodes(rules_df))
    stages.build_once("rule_edges", lambda: rules.rule_edges(rules_df, nodes))


def _recommend(base: _BaseTables, settings: SalesSettings) -> DataFrame:
    factors = fit_factors(base.purchases.dropna(), settings.seed, settings.als_blocks)
    return recommendations.recommend_products(
        factors, base.products, settings.n_recommendations
    )


def _build_ledger(base: _BaseTables, settings: SalesSettings) -> DataFrame:
    named_totals = product_sales.join_product_names(base.code_totals, base.products)
    line_aggs = count("*"), F.sum(line_amount())
    invoice_aggs = count("*"), F.sum("invoice_amount")
    totals_aggs = zeroifnull(F.sum("n_lines")), F.sum("sales_amount")
    null_amount = lit(None).cast(MONEY_TYPE)
    count_only_aggs = count("*"), null_amount
    entries = {
        "lines": (base.lines, line_aggs),
        "invoices": (base.invoices, invoice_aggs),
        "valid_lines": (base.code_totals, totals_aggs),
        "valid_invoices": (filter_valid_sales(base.invoices), invoice_aggs),
        "products": (base.products, count_only_aggs),
        "named_lines": (named_totals, totals_aggs),
        "merchandise_lines": (
            filter_merchandise(named_totals, settings.fee_codes),
            totals_aggs,
        ),
        "baskets": (base.basket_count, (F.sum("n_baskets"), null_amount)),
        "ratings": (
            ratings.build_customer_history(base.purchases, base.products),
            count_only_aggs,
        ),
    }
    stage_summaries = (
        table.agg(
            lit(stage).alias("stage"), n_rows.alias("n_rows"), amount.alias("amount")
        )
        for stage, (table, (n_rows, amount)) in entries.items()
    )
    return reduce(DataFrame.unionByName, stage_summaries)

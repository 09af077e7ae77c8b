"""Test the recommender against a dense NumPy reference and a popularity baseline."""

import functools

import numpy as np
import pyarrow as pa
import pytest

from tallyfold.operators.factors import Factors, build_factor_table, fit_factors
from tallyfold.operators.recommendations import (
    hold_out_last_day,
    build_recommendation_review,
    recommend_unpurchased_products,
)
from tallyfold.operators.scoring import ProductBlock, score_top_k_products
from tallyfold.plans import products_sql, recommendations, recommendations_sql
from tests.support import (
    assert_same_rows,
    make_input_df,
    line,
    collect_dicts,
    run_duckdb_query,
    collect_sorted_tuples,
)

RATINGS_SCHEMA = "customer_id bigint, stock_code string, quantity bigint"


class Model:
    """Ratings and fitted latent factors for a data directory, as dense matrices."""

    def __init__(self, spark, data_dir):
        ratings = collect_sorted_tuples(
            run_duckdb_query(data_dir, recommendations_sql.TRAINING_RATINGS)
        )
        customers, codes, quantities = zip(*ratings)
        self.customers, row_indices = np.unique(customers, return_inverse=True)
        self.codes, column_indices = np.unique(codes, return_inverse=True)
        self.quantity = np.zeros((len(self.customers), len(self.codes)))
        self.quantity[row_indices, column_indices] = quantities
        self.liked = self.quantity > 0

        factor_rows = collect_dicts(recommendations.preference_factors(spark, data_dir))
        assert len(factor_rows) == len(self.customers) + len(self.codes)
        rows_by_key = {(row["side"], row["entity_id"]): row for row in factor_rows}
        self.customer_rows = [
            rows_by_key["customer", str(customer)] for customer in self.customers
        ]
        self.product_rows = [rows_by_key["product", code] for code in self.codes]
        self.x = np.array([row["factors"] for row in self.customer_rows])
        self.y = np.array([row["factors"] for row in self.product_rows])

    def loss(self, x, y):
        weighted_error = ((1 + abs(self.quantity)) * (self.liked - x @ y.T) ** 2).sum()
        penalty = self.liked.sum(1) @ (x * x).sum(1) + self.liked.sum(0) @ (y * y).sum(
            1
        )
        return weighted_error + 0.1 * penalty

    def positions(self, rows):
        return (
            self.customers.searchsorted([row["customer_id"] for row in rows]),
            self.codes.searchsorted([row["stock_code"] for row in rows]),
        )

    def assert_best_five(self, rows, allowed):
        scores = np.where(allowed, self.x @ self.y.T, -np.inf)
        expected = [
            (customer, rank, score)
            for customer, score_row in zip(self.customers, scores)
            for rank, score in enumerate(
                sorted(score_row[score_row > -np.inf], reverse=True)[:5], 1
            )
        ]
        actual = [(row["customer_id"], row["rec_rank"], row["score"]) for row in rows]
        assert_same_rows(actual, expected, 1e-4)
        assert scores[self.positions(rows)] == pytest.approx(
            [s for *_, s in actual], abs=1e-4
        )
        assert len({(row["customer_id"], row["stock_code"]) for row in rows}) == len(
            rows
        )


get_fitted_model = functools.cache(Model)


def solve_als_factors(ratings, fixed_factors):
    """Solve for the optimal factors of each row of ``ratings``, given ``fixed_factors``."""
    factors = np.zeros((len(ratings), 10))
    for index, row in enumerate(ratings):
        if (row > 0).any():
            weighted = fixed_factors.T * (1 + abs(row))
            ridge = 0.1 * (row > 0).sum() * np.eye(10)
            factors[index] = np.linalg.solve(
                weighted @ fixed_factors + ridge, weighted @ (row > 0)
            )
    return factors


def test_factors_have_nearly_converged(spark, any_data):
    model = get_fitted_model(spark, any_data)
    assert [row["n_positive"] for row in model.customer_rows] == model.liked.sum(
        1
    ).tolist()
    assert [row["n_positive"] for row in model.product_rows] == model.liked.sum(
        0
    ).tolist()
    loss = model.loss(model.x, model.y)
    assert loss < model.loss(0 * model.x, 0 * model.y)
    y = solve_als_factors(model.quantity.T, model.x)
    assert model.loss(solve_als_factors(model.quantity, y), y) > 0.97 * loss


def test_recommends_top_scoring_products_with_canonical_names(spark, any_data):
    rows = collect_dicts(recommendations.product_recommendations(spark, any_data))
    get_fitted_model(spark, any_data).assert_best_five(rows, allowed=True)
    line_rows = collect_dicts(
        run_duckdb_query(any_data, products_sql.MERCHANDISE_LINES_SINGLE_NAME)
    )
    names_by_code = {row["stock_code"]: row["description"] for row in line_rows}
    assert all(row["description"] == names_by_code[row["stock_code"]] for row in rows)


def test_unpurchased_recommendations_exclude_purchases_and_favor_popular_products(
    spark, data
):
    model = get_fitted_model(spark, data)
    rows = collect_dicts(recommendations.unbought_recommendations(spark, data))
    model.assert_best_five(rows, allowed=~model.liked)
    buyer_counts = model.liked.sum(0)
    assert buyer_counts[model.positions(rows)[1]].mean() > buyer_counts.mean()


def test_purchase_overlap_meets_popularity_baseline(spark, data):
    model = get_fitted_model(spark, data)
    rows = collect_sorted_tuples(recommendations.recommendation_review(spark, data))
    assert [row[0] for row in rows] == model.customers.tolist()
    for (_, bought, recommended, overlap), quantities in zip(rows, model.quantity):
        assert bought == [
            code
            for neg_qty, code in sorted(zip(-quantities, model.codes))
            if neg_qty < 0
        ]
        assert len(set(recommended)) == 5 and overlap == len(
            set(bought) & set(recommended)
        )
    assert sum(row[3] for row in rows) >= np.sort(model.liked.sum(0))[-5:].sum()


def test_holdout_counts_match_sql_and_model_meets_popularity_baseline(spark, any_data):
    (result,) = collect_dicts(recommendations.recommender_holdout(spark, any_data))
    model_hits = result.pop("model_hits")
    assert [result] == collect_dicts(
        run_duckdb_query(any_data, recommendations_sql.HOLDOUT_BASELINE)
    )
    assert 0 < model_hits <= result["n_targets"]
    assert result["n_customers"] < 100 or model_hits >= result["popular_hits"]


def test_holds_out_last_day_only_for_customers_with_multiple_purchase_days(spark):
    invoices = {
        "a": (1, 0),
        "b": (1, 3),
        "c": (1, 3.25),
        "d": (1, None),
        "e": (2, 0),
        "f": (2, 0.25),
    }
    rows = [
        line(invoice_no, customer_id=customer, day=day)
        for invoice_no, (customer, day) in invoices.items()
    ]
    holdout_df = hold_out_last_day(make_input_df(spark, "invoice_lines", rows)).filter(
        "held_out"
    )
    assert collect_sorted_tuples(holdout_df.select("invoice_no")) == [("b",), ("c",)]


@pytest.mark.parametrize("share_excluded", [0, 0.6, 0.95])
def test_block_pruning_preserves_top_k_products(spark, beyond_limits, share_excluded):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(50, 4)) * (np.arange(50) > 0)[:, None]
    y = rng.normal(size=(60, 4)) * rng.lognormal(size=(60, 1))
    excluded_mask = rng.random((50, 60)) < share_excluded
    factors = Factors(
        spark.createDataFrame(
            enumerate(x.tolist()), "customer_id bigint, factors array<double>"
        ),
        spark.createDataFrame(
            enumerate(y.tolist()), "stock_code string, factors array<double>"
        ),
    )
    excluded_df = spark.createDataFrame(
        [(*pair, 1) for pair in np.argwhere(excluded_mask).tolist()], RATINGS_SCHEMA
    )
    rows = collect_sorted_tuples(score_top_k_products(factors, 5, excluded_df))
    scores = x @ y.T
    expected = [
        (customer, rank, score)
        for customer in range(50)
        for rank, score in enumerate(
            np.sort(scores[customer, ~excluded_mask[customer]])[::-1][:5], 1
        )
    ]
    assert_same_rows(
        [(customer, rank, score) for customer, rank, _, score in rows], expected
    )
    for customer, _, code, score in rows:
        assert not excluded_mask[customer, int(code)]
        assert score == pytest.approx(scores[customer, int(code)])


def test_fits_small_catalog_with_returns_only_customers(spark):
    rows = [
        (1, "a", 3),
        (1, "b", 1),
        (2**40, "a", 2),
        (2**40, "c", -1),
        (3, "b", -2),
        (3, "c", 0),
    ]
    ratings_df = spark.createDataFrame(rows, RATINGS_SCHEMA)
    factors = fit_factors(ratings_df, iterations=2)
    zero_vector_ids = {
        row["entity_id"]
        for row in collect_dicts(build_factor_table(factors))
        if not any(row["factors"])
    }
    assert zero_vector_ids == {"3", "c"}
    recommendations_df = recommend_unpurchased_products(factors, ratings_df).select(
        "customer_id", "stock_code"
    )
    assert collect_sorted_tuples(recommendations_df) == [
        (1, "c"),
        (3, "a"),
        (3, "b"),
        (3, "c"),
        (2**40, "b"),
        (2**40, "c"),
    ]
    (row,) = collect_dicts(
        build_recommendation_review(factors, ratings_df, customers=[3])
    )
    assert (row["bought"], len(row["recommended"]), row["n_already_bought"]) == (
        [],
        3,
        0,
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", -1)]])
def test_scores_are_zero_without_positive_ratings(spark, rows):
    factors = fit_factors(spark.createDataFrame(rows, RATINGS_SCHEMA))
    assert collect_sorted_tuples(score_top_k_products(factors)) == [
        (1, 1, "a", 0.0)
    ] * len(rows)


def test_prunes_low_norm_vectors_within_single_small_block(spark, data):
    model = get_fitted_model(spark, data)
    vectors = model.y[np.argsort(-np.linalg.norm(model.y, axis=1))]
    positions = np.arange(len(vectors))
    products = {
        "stock_code": positions,
        "position": positions,
        "vector": vectors.tolist(),
    }
    block = ProductBlock(pa.table(products))
    customers = pa.record_batch(
        {"customer_id": model.customers, "factors": model.x.tolist()}
    )
    top_scores = pa.Table.from_batches(block.best_for(customers, 5))["score"].to_numpy()
    assert top_scores == pytest.approx(-np.sort(-model.x @ vectors.T)[:, :5].ravel())
    assert block.pairs_scored < 0.75 * len(model.x) * len(vectors)


def test_fit_depends_on_seed_and_block_count_but_not_size_limits(spark, request):
    ratings_df = spark.createDataFrame(
        [(i % 7, str(i % 11), i % 5) for i in range(50)], RATINGS_SCHEMA
    )

    def fit_and_recommend(seed, n_blocks):
        return collect_sorted_tuples(
            score_top_k_products(fit_factors(ratings_df, seed, n_blocks, iterations=2))
        )

    baseline = fit_and_recommend(1, 2)
    assert baseline != fit_and_recommend(2, 2) and baseline != fit_and_recommend(1, 3)
    request.getfixturevalue("beyond_limits")
    assert_same_rows(fit_and_recommend(1, 2), baseline, 1e-5)


def test_reranks_only_customers_whose_top_k_can_improve():
    rng = np.random.default_rng(1)
    customer_factors = rng.normal(size=(50, 10))
    vectors = rng.normal(size=(12_800, 10))
    vectors *= (
        np.linspace(1, 0.99, len(vectors))[:, None]
        / np.hypot.reduce(vectors.T)[:, None]
    )
    codes = np.arange(len(vectors))
    products = {"stock_code": codes, "position": codes, "vector": vectors.tolist()}
    block = ProductBlock(pa.table(products))
    customers = pa.record_batch(
        {"customer_id": range(50), "factors": customer_factors.tolist()}
    )
    (top_k_batch,) = block.best_for(customers, 5)
    expected = np.argsort(-customer_factors @ vectors.T)[:, :5]
    assert top_k_batch["stock_code"].to_pylist() == expected.ravel().tolist()
    assert block.pairs_ranked < 0.25 * block.pairs_scored

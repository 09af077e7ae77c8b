"""Stepwise selection of a non-seasonal ARIMA order per symbol (Hyndman and Khandakar, 2008).

The search runs as a loop of shuffle-free Spark jobs over all symbols. Each iteration fits the
candidate orders within the existing partitions and keeps the model with the lowest AICc per symbol.
The search for a symbol ends once every neighbour of its best order has been evaluated.
"""

from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_min,
    arrow_udf,
    col,
    concat,
    count_if,
    least,
    lit,
    log,
    size,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tallyfold.checkpoints import checkpoint_with_metrics
from tallyfold.functions.arma import fit_arma
from tallyfold.functions.arrow import flatten_with_indices

# Initial candidate orders for every search, as (p, q, with_mean).
INITIAL_ORDERS = ((2, 2, True), (0, 0, True), (1, 0, True), (0, 1, True), (0, 0, False))

_FIT_SCHEMA = (
    "ar array<double>, ma array<double>, mu double, sigma2 double, loglik double, "
    "on_margin boolean, converged boolean"
)
# Structs are compared field by field, so aicc must come first to rank models by it.
_MODEL_TYPE = (
    "struct<aicc double, aic double, bic double, "
    f"terms struct<p int, q int, with_mean boolean>, fit struct<{_FIT_SCHEMA}>>"
)


def select_arima(series: DataFrame, max_p: int = 5, max_q: int = 5) -> DataFrame:
    """Return the order, coefficients and information criteria of the best model per symbol.

    ``series`` is the output of ``difference_until_stationary``. ``mu`` is null for models without
    a mean, which is always the case after differencing twice. Fits that did not converge are
    rejected, as are multi-term fits near a unit root, where terms tend to cancel. Each symbol's
    model is independent of the other rows and of the partitioning.
    """
    initial_orders = (
        _order(lit(p), lit(q), (col("d") < 2) & mean) for p, q, mean in INITIAL_ORDERS
    )
    state = series.select(
        "symbol",
        "d",
        "values",
        lit(None).cast(_MODEL_TYPE).alias("best"),
        _admissible_orders(array(*initial_orders), max_p, max_q).alias("orders"),
    ).withColumn("tried", F.slice("orders", 1, 0))

    fit_type = to_arrow_type(StructType.fromDDL(_FIT_SCHEMA))

    @arrow_udf(f"array<struct<{_FIT_SCHEMA}>>")
    def fit_orders(values: pa.Array, orders: pa.Array) -> pa.Array:
        return _fit_orders(values, orders, fit_type)

    models = zip_with("orders", fit_orders("values", "orders"), _score_model)
    updates = {
        "best": least("best", array_min(models)),
        "tried": concat("tried", "orders"),
    }
    next_orders = array_except(
        _admissible_orders(_neighbour_orders(col("best.terms")), max_p, max_q), "tried"
    )

    completed, n_active = [], None
    while n_active != 0:
        state, n_active = checkpoint_with_metrics(state, count_if(size("orders") > 0))
        completed.append(
            state.where("size(orders) = 0").select("symbol", "d", "best.*")
        )
        state = (
            state.where("size(orders) > 0")
            .withColumns(updates)
            .withColumn("orders", next_orders)
        )
    estimates = (f"fit.{name}" for name in ("ar", "ma", "mu", "sigma2", "loglik"))
    return reduce(DataFrame.unionByName, completed).select(
        "symbol", "terms.p", "d", "terms.q", *estimates, "aicc", "aic", "bic"
    )


def _order(p: Column, q: Column, with_mean: Column) -> Column:
    return struct(p.alias("p"), q.alias("q"), with_mean.alias("with_mean"))


def _n_parameters(order: Column) -> Column:
    return order["p"] + order["q"] + order["with_mean"].cast("int") + 1


def _neighbour_orders(order: Column) -> Column:
    """Return the orders with p, q or both changed by one, plus ``order`` with its mean toggled."""
    p = order["p"]
    q = order["q"]
    with_mean = order["with_mean"]
    neighbours = (
        _order(p + i, q + j, with_mean)
        for i in (-1, 0, 1)
        for j in (-1, 0, 1)
        if i or j
    )
    return array(*neighbours, _order(p, q, ~with_mean))


def _admissible_orders(orders: Column, max_p: int, max_q: int) -> Column:
    """Return the distinct orders within the limits that have enough observations for an AICc."""

    def is_admissible(order: Column) -> Column:
        return (
            order["p"].between(0, max_p)
            & order["q"].between(0, max_q)
            & ~(order["with_mean"] & (col("d") == 2))
            & (size("values") > _n_parameters(order) + 1)
        )

    return F.filter(array_distinct(orders), is_admissible)


def _score_model(order: Column, fit: Column) -> Column:
    """Return a struct of the information criteria, order and fit, or null for a rejected fit."""
    m = size("values").cast("double")
    k = _n_parameters(order)
    deviance = -2 * fit["loglik"]
    model = struct(
        (deviance + 2 * k * m / (m - k - 1)).alias("aicc"),
        (deviance + 2 * k).alias("aic"),
        (deviance + k * log(m)).alias("bic"),
        order.alias("terms"),
        fit.alias("fit"),
    )
    passes_root_check = (order["p"] + order["q"] < 2) | ~fit["on_margin"]
    return when(deviance.isNotNull() & fit["converged"] & passes_root_check, model)


def _fit_orders(
    values: pa.ListArray, orders: pa.ListArray, fit_type: pa.DataType
) -> pa.ListArray:
    """Fit one ARMA model per candidate order for each series."""
    row_indices, terms = flatten_with_indices(orders)
    series = [values[i].values.to_numpy() for i in row_indices]
    fits = fit_arma(
        series, *(field.to_numpy(zero_copy_only=False) for field in terms.flatten())
    )
    offsets = pc.subtract(orders.offsets, orders.offsets[0])
    return pa.ListArray.from_arrays(offsets, pa.array(fits, fit_type, from_pandas=True))

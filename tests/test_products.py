"""Jobs about products, against reference SQL."""

import numpy as np
import pytest

from tillroll.plans import products

from .compare import assert_same_rows
from .conftest import sf_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_product_master(spark, scale):
    d = sf_dir(scale)
    assert_same_rows(products.product_master(spark, d), d, products.PRODUCT_MASTER_SQL)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_learnt_prices_beat_the_levels(spark, scale):
    rows = products.price_model(spark, sf_dir(scale), "price_model_under_test").toPandas()
    assert rows.model_price.between(0, 1000).all()
    shown = rows[~rows.is_hidden].actual_price.astype(float)
    assert (shown.isna() | (shown > 1000)).all()
    known = rows[rows.is_hidden & (rows.actual_price.astype(float) <= 1000) & rows.cascade_price.notna()]
    error = lambda column: np.median(np.abs(known[column] - known.actual_price.astype(float)))
    # little can be learnt from a few hundred receipts
    assert error("model_price") <= error("cascade_price") * (0.5 if len(known) >= 5000 else 1)


def test_prices_by_the_best_clue(spark):
    schema = "receipt_item_id string, global_product_id string, brand_id string, primary_category_id string, tertiary_category_id string, price double"
    facts = [(f"{i}", "0123", "7", "1", None, 2.0) for i in range(9)] + [(f"x{i}", None, "8", "1", "", float(i)) for i in range(50)]
    model = products.learn_prices(spark.createDataFrame([*facts, ("far", "0123", "7", "1", None, 5000.0), (None, "0123", "7", "1", None, 9.0)], schema))
    asked = spark.createDataFrame([("a", "0123", "8", None, None, None), ("b", "", "8", None, None, None), ("c", None, None, None, None, None)], schema)
    price = lambda model: {r.receipt_item_id: r.model_price for r in products.estimated_price(asked, model).collect()}
    assert price(model) == {"a": 2.0, "b": 24.0, "c": 20.0}
    assert set(price(products.learn_prices(spark.createDataFrame([], schema))).values()) == {0.0}

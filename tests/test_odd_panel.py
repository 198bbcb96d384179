"""Test the estimators against a dense NumPy reference on a small synthetic panel of edge cases."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shelfspark.models import logit, logit_tables
from shelfspark.operators.shares import logit_sample
from shelfspark.sources.storage import stage
from tests.dense_logit import YIELDS, DenseFit
from tests.helpers import assert_frames_equal, to_pandas

SIGMA = (1.0, 0.5)


@pytest.fixture(scope="module")
def panel(spark):
    """Return a skewed panel of twenty stores, with a third of the rows in the first, plus two edge-case markets."""
    rng = np.random.default_rng(8)
    markets = [
        (store, month) for store in range(20) for month in range(3 if store else 28)
    ]
    records = [
        (*market, code)
        for market in markets
        for code in range(16)
        if rng.random() < 0.5
    ]
    # Add a single-product market and a market whose product-month pairs appear in no other store.
    records += [(30, 0, 3), (31, 99, 16), (31, 99, 17), (31, 99, 5)]
    data = pd.DataFrame(records, columns=["store", "month_idx", "code"])
    data[YIELDS] = rng.uniform(1, 9, (18, 3))[data.code]
    data[["slim", "value_line", "premium", "flavored"]] = rng.integers(0, 2, (18, 4))[
        data.code
    ]
    data = data.assign(
        prod_id=(data.code * 7_000_000).astype(str).str.zfill(11),
        brand_clean=[[None, "", "a", "b", "c", "d"][code % 6] for code in data.code],
        generic_hardcoded=(data.code == 8).astype(int),
        prod_mkt_share=rng.uniform(1e-6, 0.05, len(data)),
        avg_pack_price=2 + data.code / 8 + rng.normal(0, 0.1, len(data)),
        dlx=0,
        carton=1,
        supslim=data.slim,
    )
    data.loc[data.code == 9, "nic_mean"] = None
    data.loc[[5, 6], "avg_pack_price"] = [np.nan, 12.0]
    return stage(spark.createDataFrame(pa.Table.from_pandas(data)))


def test_linear_models_match_dense_reference(panel):
    sample = stage(logit_sample(panel))
    fits = logit.fit_models(
        sample, [logit.LOGIT_UPC, logit.NESTED_LOGIT_POOLED, logit.NESTED_LOGIT_UPC]
    )
    stacked_panels = pd.concat(
        [to_pandas(sample).assign(panel=name) for name in ("pooled", "upc")]
    )
    dense_fits = [DenseFit(stacked_panels, fit.model.name) for fit in fits]
    for fit, expected in zip(fits, dense_fits):
        assert fit.status == expected.status
        assert_frames_equal(
            logit_tables.coefficients(fit), expected.coefficients(), rtol=1e-7
        )
    for name in ("first_stage_coefficients", "first_stage_diagnostics"):
        actual = getattr(logit_tables, name)(fits)
        expected = pd.DataFrame(
            [row for fit in dense_fits for row in getattr(fit, name)()],
            columns=actual.columns,
        )
        assert_frames_equal(actual, expected, rtol=1e-7)

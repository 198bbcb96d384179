"""Dense NumPy reference implementations of the linear demand models, used to validate the Spark jobs."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd

MARKET = ["store", "month_idx"]
YIELDS = ["tar_mean", "nic_mean", "co_mean"]
FLAGS = ["dlx", "supslim", "slim", "value_line", "premium", "flavored", "carton"]
RIVAL_SUM_COLUMNS = [
    "rival_tar",
    "own_tar",
    "rival_nic",
    "own_nic",
    "rival_co",
    "own_co",
]
NEST_INSTRUMENTS = [
    "same_tar",
    "other_tar",
    "same_nic",
    "other_nic",
    "same_co",
    "other_co",
    "same_count",
    "other_count",
]

# Model name -> (panel, endogenous columns, exogenous columns, instruments).
MODELS = {
    "logit_pooled": (
        "pooled",
        ["price"],
        FLAGS + YIELDS,
        ["z_haus", *RIVAL_SUM_COLUMNS, "rival_count"],
    ),
    "logit_upc": (
        "upc",
        ["price"],
        YIELDS,
        ["z_haus", *RIVAL_SUM_COLUMNS, "rival_count"],
    ),
    "nested_logit_pooled": (
        "pooled",
        ["price", "ln_s_within"],
        FLAGS + YIELDS,
        ["z_haus", *RIVAL_SUM_COLUMNS, "rival_count", *NEST_INSTRUMENTS],
    ),
    "nested_logit_upc": (
        "upc",
        ["price", "ln_s_within"],
        FLAGS + YIELDS,
        [
            "z_haus",
            *RIVAL_SUM_COLUMNS,
            "market_others",
            "rival_count",
            *NEST_INSTRUMENTS,
        ],
    ),
    "logit_pooled_hausman": ("pooled", ["price"], FLAGS + YIELDS, ["z_haus"]),
}


def other_store_price(df: pd.DataFrame, keys: list[str]) -> pd.Series:
    all_stores = df.groupby(keys).price
    own_store = df.groupby([*keys, "store"]).price
    count = all_stores.transform("size") - own_store.transform("size")
    return (all_stores.transform("sum") - own_store.transform("sum")) / count.where(
        count > 0
    )


def with_instruments(df: pd.DataFrame, by_firm: bool) -> pd.DataFrame:
    df = df.assign(owner=df.brand_key, count_mean=1.0)
    groupings = [["prod_id", "month_idx"], ["prod_id"], ["owner", "month_idx"]]
    if by_firm:
        prefix = df.prod_id.str.lstrip("0").str[:5].replace("", "unk")
        df["owner"] = df.brand_key.where(df.brand_key != "generic", prefix)
        groupings = [
            ["prod_id", "month_idx"],
            ["owner", "month_idx"],
            ["prod_id"],
            ["nest", "month_idx"],
        ]
    df["z_haus"] = (
        pd.concat([other_store_price(df, keys) for keys in groupings], axis=1)
        .bfill(axis=1)
        .iloc[:, 0]
    )
    for name in ("tar", "nic", "co", "count"):
        value_col = f"{name}_mean"
        for group_col, in_prefix, out_prefix in (
            ("owner", "own", "rival"),
            ("nest", "same", "other"),
        ):
            group_sum = df.groupby([*MARKET, group_col])[value_col].transform("sum")
            df[f"{in_prefix}_{name}"] = group_sum - df[value_col]
            df[f"{out_prefix}_{name}"] = (
                df.groupby(MARKET)[value_col].transform("sum") - group_sum
            )
    return df.assign(market_others=df.own_count + df.rival_count)


def projection(target: np.ndarray, regressors: np.ndarray) -> np.ndarray:
    return regressors @ np.linalg.lstsq(regressors, target)[0]


def fit_with_clustered_covariance(
    y: np.ndarray, x: np.ndarray, x_hat: np.ndarray, stores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the coefficients, their store-clustered covariance and the residuals."""
    gram_inv = np.linalg.inv(x_hat.T @ x_hat)
    beta = gram_inv @ x_hat.T @ y
    residuals = y - x @ beta
    scores = pd.DataFrame(x_hat * residuals[:, None]).groupby(stores).sum().to_numpy()
    return beta, gram_inv @ scores.T @ scores @ gram_inv, residuals


class DenseFit:
    def __init__(self, sample: pd.DataFrame, name: str):
        self.name = name
        self.panel, endogenous, exogenous, instruments = MODELS[name]
        self.sample = sample[sample.panel == self.panel]
        raw = with_instruments(self.sample, by_firm=name == "nested_logit_upc")
        columns = ["log_s", *endogenous, *exogenous, *instruments]
        self.raw = raw[raw.z_haus.notna()]
        self.data = (raw[columns] - raw.groupby(MARKET)[columns].transform("mean"))[
            raw.z_haus.notna()
        ]

        self.status, self.z_names = {}, []
        for term in columns[1:]:
            values = self.data[term].to_numpy()
            self.status[term] = "kept"
            if values.std() <= 1e-10 * math.sqrt((self.raw[term] ** 2).mean()):
                self.status[term] = "constant"
            elif term not in endogenous:
                residuals = values - projection(
                    values, self.data[self.z_names].to_numpy()
                )
                if residuals @ residuals <= 1e-10 * values @ values:
                    self.status[term] = "redundant"
                else:
                    self.z_names.append(term)
        self.endogenous, self.exogenous, self.instruments = (
            [term for term in terms if self.status[term] == "kept"]
            for terms in (endogenous, exogenous, instruments)
        )
        self.x_names = self.endogenous + self.exogenous
        self.y, self.x, self.z = (
            self.data[names].to_numpy()
            for names in ("log_s", self.x_names, self.z_names)
        )
        self.stores, self.n_stores = self.raw.store.to_numpy(), self.raw.store.nunique()
        self.h = projection(self.x, self.z)
        self.b, self.covariance, self.u = fit_with_clustered_covariance(
            self.y, self.x, self.h, self.stores
        )
        self.estimates = dict(zip(self.x_names, self.b))

    def coefficients(self) -> pd.DataFrame:
        (n, k), g = self.x.shape, self.n_stores
        beta, covariance, _ = fit_with_clustered_covariance(
            self.y, self.x, self.x, self.stores
        )
        fits = {
            "ols": (beta, covariance * g / (g - 1) * (n - 1) / (n - k)),
            "2sls": (self.b, self.covariance),
        }
        table = pd.concat(
            pd.DataFrame(
                {
                    "estimator": name,
                    "term": self.x_names,
                    "estimate": beta,
                    "std_error": np.sqrt(np.diag(covariance)),
                }
            )
            for name, (beta, covariance) in fits.items()
        ).reset_index(drop=True)
        z = table.estimate / table.std_error
        margin = 1.959963985 * table.std_error
        p_value = [math.erfc(abs(value) / math.sqrt(2)) for value in z]
        return table.assign(
            z=z,
            p_value=p_value,
            ci_low=table.estimate - margin,
            ci_high=table.estimate + margin,
            n_obs=n,
            n_stores=g,
        )

    def wald(self, beta: np.ndarray, covariance: np.ndarray) -> float:
        return (
            beta @ np.linalg.solve(covariance, beta)
            if self.n_stores > len(beta)
            else np.nan
        )

    def first_stage_coefficients(self) -> Iterator[tuple]:
        z = self.z / [
            self.data[term].std() if term in self.instruments else 1.0
            for term in self.z_names
        ]
        for target in self.endogenous:
            beta, covariance, _ = fit_with_clustered_covariance(
                self.data[target].to_numpy(), z, z, self.stores
            )
            yield from (
                (self.name, target, *row)
                for row in zip(self.z_names, beta, np.sqrt(np.diag(covariance)))
            )

    def first_stage_diagnostics(self) -> Iterator[tuple]:
        k = len(self.exogenous)
        for i, target in enumerate(self.endogenous):
            y = self.data[target].to_numpy()
            beta, covariance, u = fit_with_clustered_covariance(
                y, self.z, self.z, self.stores
            )
            u_restricted = y - projection(y, self.z[:, :k])
            shea_r2 = (
                np.linalg.inv(self.x.T @ self.x)[i, i]
                / np.linalg.inv(self.h.T @ self.h)[i, i]
            )
            r2 = (
                1 - u @ u / (y @ y),
                1 - u @ u / (u_restricted @ u_restricted),
                shea_r2,
            )
            yield self.name, target, len(self.instruments), *r2, self.wald(
                beta[k:], covariance[k:, k:]
            )

    def brand_effects(self) -> pd.DataFrame:
        df = self.sample[self.sample.groupby(MARKET).share.transform("size") > 1]
        df = df.assign(S=df.share, R=df.share * df.price, F=df.share * df.flavored)
        brands = df.groupby([*MARKET, "brand_key"], as_index=False)[
            ["S", "R", "F"]
        ].sum()
        pairs = brands.merge(brands, on=MARKET, suffixes=("_b", "_c"))
        same_brand = pairs.brand_key_b == pairs.brand_key_c
        pairs["price"] = self.estimates["price"] * (
            same_brand * pairs.R_b / pairs.S_b - pairs.R_c
        )
        pairs["percent"] = 100 * pairs.price
        pairs["flavor"] = -self.estimates.get("flavored", 0.0) * (
            same_brand * pairs.F_b - pairs.S_b * pairs.F_c
        )
        pairs = pairs.rename(
            columns={"brand_key_b": "affected_brand", "brand_key_c": "shocked_brand"}
        )
        return pairs.groupby(["affected_brand", "shocked_brand"], as_index=False).agg(
            n_markets=("price", "size"),
            price_elasticity=("price", "mean"),
            price_elasticity_pct=("percent", "mean"),
            flavored_semi_delta=("flavor", "mean"),
        )


def policy_shares(sample: pd.DataFrame, pooled_beta: float) -> pd.DataFrame:
    def predict_shares(weight: pd.Series) -> pd.Series:
        return weight / (
            1
            + weight.groupby([sample.panel, sample.store, sample.month_idx]).transform(
                "sum"
            )
        )

    beta = np.where(sample.panel == "pooled", pooled_beta, 0.0)
    return sample[
        ["panel", *MARKET, "prod_id", "brand_key", "flavored", "share"]
    ].assign(
        share_renormalized=predict_shares(np.exp(sample.log_s)),
        share_a=predict_shares(np.exp(sample.log_s - beta * sample.flavored)),
        share_b=predict_shares(np.exp(sample.log_s) * (1 - sample.flavored)),
    )

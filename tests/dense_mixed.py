"""Reference mixed logit for validating the Spark jobs, using the BLP contraction and per-market Jacobians."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd

RANDOM_COEFFICIENT_COLUMNS = ["prices", "flavored"]
SIGMA_NAMES = ["sigma_price", "sigma_flavored"]
X = [
    "intercept",
    "prices",
    "value_line",
    "premium",
    "tar_mean",
    "nic_mean",
    "co_mean",
    "flavored",
]
EXOGENOUS = [name for name in X if name != "prices"]
Z = [*EXOGENOUS, "z_haus", "rival_tar", "rival_nic", "rival_co", "rival_count"]

_POINTS, _MASSES = np.polynomial.hermite.hermgauss(5)
NODES = np.sqrt(2) * np.array([(v, t) for v in _POINTS for t in _POINTS])
WEIGHTS = np.outer(_MASSES, _MASSES).ravel() / np.pi


class DenseMixedLogit:
    def __init__(self, products: pd.DataFrame):
        self.products = products.sort_values(
            ["market_ids", "product_ids"], ignore_index=True
        ).assign(intercept=1.0)
        self.market = self.products.groupby("market_ids").ngroup().to_numpy()
        self.starts = np.flatnonzero(np.diff(self.market, prepend=-1))
        self.slices = [
            slice(start, end)
            for start, end in zip(self.starts, [*self.starts[1:], len(self.market)])
        ]
        self.shares, self.traits = (
            self.products.shares.to_numpy(),
            self.products[RANDOM_COEFFICIENT_COLUMNS].to_numpy(),
        )
        self.logit_delta = np.log(self.shares / (1 - self.market_sum(self.shares)))
        self.used = self.products.z_haus.notna().to_numpy()
        self.x, self.z = (
            self.products.loc[self.used, names].to_numpy(float) for names in (X, Z)
        )
        self.solved = {}

    def market_sum(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)[self.market]

    def probabilities(
        self, delta: np.ndarray, sigma, features: np.ndarray | None = None
    ) -> np.ndarray:
        exp_utility = np.exp(
            delta[:, None]
            + ((self.traits if features is None else features) * sigma) @ NODES.T
        )
        return exp_utility / (1 + self.market_sum(exp_utility))

    def delta(self, sigma) -> np.ndarray:
        if tuple(sigma) not in self.solved:
            exp_mu = np.exp((self.traits * sigma) @ NODES.T)
            delta = self.logit_delta.copy()
            update = 1.0
            while np.abs(update).max() > 1e-13:
                exp_utility = np.exp(delta)[:, None] * exp_mu
                update = np.log(
                    self.shares
                    / ((exp_utility / (1 + self.market_sum(exp_utility))) @ WEIGHTS)
                )
                delta += update
            self.solved[tuple(sigma)] = delta
        return self.solved[tuple(sigma)]

    def slope(self, delta: np.ndarray, sigma, features: np.ndarray) -> np.ndarray:
        """Compute the Jacobian of delta with respect to sigma per market, using the implicit function theorem."""
        probs = self.probabilities(delta, sigma, features)
        jacobian = np.empty((len(delta), 2))
        for rows in self.slices:
            p, x = probs[rows], features[rows]
            ds_dsigma = [
                (p * NODES[:, k] * (x[:, [k]] - x[:, k] @ p)) @ WEIGHTS for k in (0, 1)
            ]
            jacobian[rows] = -np.linalg.solve(
                np.diag(p @ WEIGHTS) - (p * WEIGHTS) @ p.T, np.column_stack(ds_dsigma)
            )
        return jacobian

    def concentrate(
        self, sigma, z: np.ndarray, weight: np.ndarray | None = None
    ) -> tuple[np.ndarray, float, np.ndarray]:
        """Return the linear coefficients, GMM objective and residuals for a fixed sigma."""
        weight = np.linalg.inv(z.T @ z / len(z)) if weight is None else weight
        delta = self.delta(sigma)[self.used]
        zx = z.T @ self.x
        beta = np.linalg.solve(zx.T @ weight @ zx, zx.T @ weight @ z.T @ delta)
        xi = delta - self.x @ beta
        moments = z.T @ xi / len(z)
        return beta, len(z) * moments @ weight @ moments, xi

    def optimal_instruments(self, beta: np.ndarray, sigma) -> pd.DataFrame:
        expected = self.products.copy()
        expected.loc[self.used, "prices"] = (
            self.z @ np.linalg.lstsq(self.z, self.x[:, 1])[0]
        )
        jac = self.slope(
            expected[X].to_numpy() @ beta,
            sigma,
            expected[RANDOM_COEFFICIENT_COLUMNS].to_numpy(),
        )
        ids = expected[["market_ids", "product_ids"]]
        return ids.assign(
            expected_price=expected.prices,
            z_sigma_price=jac[:, 0],
            z_sigma_flavored=jac[:, 1],
        )

    def firm_elasticities(self, alpha: float, sigma) -> pd.DataFrame:
        price_coef = alpha + sigma[0] * NODES[:, 0]
        probs = self.probabilities(self.delta(sigma), sigma)
        firm_ids = self.products.firm_ids.to_numpy()
        effects = []
        for rows in self.slices:
            p, firms = probs[rows], sorted(set(firm_ids[rows]))
            ds_dlogp = (
                np.diag(p @ (WEIGHTS * price_coef)) - (p * WEIGHTS * price_coef) @ p.T
            ) * self.traits[rows, 0]
            ownership = np.array(
                [firm_ids[rows] == firm for firm in firms], dtype=float
            )
            elasticity = (
                ownership
                @ ds_dlogp
                @ ownership.T
                / (ownership @ self.shares[rows])[:, None]
            )
            effects += [
                (*pair, value)
                for pair, value in zip(
                    itertools.product(firms, firms), elasticity.ravel()
                )
            ]
        group_keys = ["affected_firm", "shocked_firm"]
        grouped = pd.DataFrame(effects, columns=[*group_keys, "effect"]).groupby(
            group_keys
        )
        return grouped.effect.agg(
            n_markets="size", price_elasticity="mean"
        ).reset_index()

    def flavor_ban(self, sigma) -> pd.DataFrame:
        is_flavored = self.products.flavored.to_numpy() == 1
        post_ban_shares = (
            self.probabilities(np.where(is_flavored, -np.inf, self.delta(sigma)), sigma)
            @ WEIGHTS
        )
        products = self.products.assign(
            banned=self.shares * is_flavored, after=post_ban_shares
        )
        totals = products.groupby("market_ids")[["banned", "shares", "after"]].sum()
        expected = pd.DataFrame(
            {
                "flavored_share": totals.banned,
                "outside_before": 1 - totals.shares,
                "outside_after": 1 - totals.after,
                "quit_fraction": (totals.shares - totals.after)
                / totals.banned.where(totals.banned > 0),
            }
        )
        return expected.reset_index()

    def optimal_z(self, step: pd.DataFrame) -> np.ndarray:
        estimates = step.set_index("term").estimate
        iv_df = self.optimal_instruments(
            estimates[X].to_numpy(), np.maximum(estimates[SIGMA_NAMES].to_numpy(), 0.01)
        )
        z = np.column_stack([self.products[EXOGENOUS], iv_df.iloc[:, 2:]])[self.used]
        return z / np.abs(z).mean(axis=0)

    def assert_two_step_gmm(self, result: pd.DataFrame, z: np.ndarray) -> None:
        """Assert that each GMM step is a local minimum with outputs matching those recomputed from its sigma."""
        weight = np.linalg.inv(z.T @ z / len(z))
        for step_number in (1, 2):
            step = result[result.step == step_number].set_index("term")
            sigma = step.estimate.reindex(SIGMA_NAMES, fill_value=0.0).to_numpy()
            beta, objective, xi = self.concentrate(sigma, z, weight)
            assert (
                step.converged.all()
                and (step.n_obs == len(z)).all()
                and (sigma >= 0).all()
            )
            np.testing.assert_allclose(step.estimate[X], beta, rtol=1e-6, atol=1e-8)
            np.testing.assert_allclose(step.objective, objective, rtol=1e-7, atol=1e-7)
            for axis in np.eye(2)[: len(step) - len(X)]:
                for perturbed_sigma in (
                    sigma + 0.01 * axis,
                    np.maximum(sigma - 0.01 * axis, 0),
                ):
                    assert (
                        self.concentrate(perturbed_sigma, z, weight)[1]
                        > objective - 1e-6
                    )

            is_interior = sigma >= 0.001
            delta_jacobian = self.slope(self.delta(sigma), sigma, self.traits)[
                self.used
            ]
            moment_jacobian = (
                z.T
                @ np.column_stack([-self.x, delta_jacobian[:, is_interior]])
                / len(z)
            )
            moment_cov = np.cov((z * xi[:, None]).T, ddof=0)
            hessian = moment_jacobian.T @ weight @ moment_jacobian
            scale = np.sqrt(np.diag(hessian))
            if np.linalg.eigvalsh(hessian / np.outer(scale, scale)).min() < 1e-10:
                assert step.std_error.isna().all()
            else:
                influence = np.linalg.solve(hessian, moment_jacobian.T @ weight)
                se = np.sqrt(np.diag(influence @ moment_cov @ influence.T) / len(z))
                np.testing.assert_allclose(
                    step.std_error[[*X, *np.array(SIGMA_NAMES)[is_interior]]],
                    se,
                    rtol=1e-5,
                )
                assert step.std_error.notna().sum() == moment_jacobian.shape[1]
            weight = np.linalg.inv(moment_cov)

"""Lifetime value from fitted distributions of buying pace, dropout and spend.

Purchases follow the BG/NBD model of Fader, Hardie and Lee (2005): a customer buys at a personal pace drawn from
Gamma(r, alpha), and after each repeat purchase leaves for good with a personal chance drawn from Beta(a, b).
Spend follows the Gamma-Gamma model of the same authors. A "purchase" is a day on which the customer bought.

Unlike the plain projection in `retail.lifetime_value`, this covers one-time buyers too, and expects little from
a once frequent buyer who has long been silent.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    datediff,
    exp,
    greatest,
    least,
    lit,
    log,
    log1p,
    pandas_udf,
    when,
)

from tillsight.functions.distributions import log_gamma
from tillsight.functions.numbers import safe_divide
from tillsight.models import purchase_outlook
from tillsight.models.likelihood import Fit, maximise_likelihood
from tillsight.operators.frames import scalar_aggregate
from tillsight.operators.joins import Lookup
from tillsight.retail.lifetime_value import (
    DAYS_PER_MONTH,
    HORIZON_MONTHS,
    MONTHLY_DISCOUNT_RATE,
    discount_factors,
)
from tillsight.session import run_concurrently, register_module_by_value
from tillsight.sources.scratch import materialize


def summarise_purchases(lines: DataFrame, end: Column | None = None) -> DataFrame:
    """All that the model needs to know of each customer.

    That is ``repeat_purchases``, ``revenue``, and the days from the first purchase to the last (``active_days``)
    and to the end date (``observed_days``), which is by default the table's last.
    """
    day = col("invoice_date").cast("date")
    customers = (
        lines.dropna(subset="invoice_date")
        .groupBy("customer_id")
        .agg(
            (count_distinct(day) - 1).alias("repeat_purchases"),
            datediff(F.max(day), F.min(day)).alias("active_days"),
            F.min(day).alias("first_day"),
            F.sum("total_price").cast("double").alias("revenue"),
        )
    )
    end = scalar_aggregate(lines, F.max(day)) if end is None else end
    return materialize(
        customers.withColumn("observed_days", datediff(end, "first_day")).drop(
            "first_day"
        )
    )


def _dropout_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Minus infinity without a repeat purchase, since the model lets nobody leave before one."""
    repeats = col("repeat_purchases")
    silence = log((alpha + col("observed_days")) / (alpha + col("active_days")))
    return when(
        repeats > 0, log(a) - log(b + (repeats - 1)) + (r + repeats) * silence
    ).otherwise(-float("inf"))


def _fit_purchases(patterns: DataFrame) -> Fit:
    # Customers with the same three day counts are alike to the model, so the calendar bounds these rows.
    kinds = patterns.groupBy("repeat_purchases", "active_days", "observed_days").agg(
        count("*").alias("weight")
    )
    r, alpha, a, b = map(col, ("r", "alpha", "a", "b"))
    repeats = col("repeat_purchases")
    left = _dropout_log_odds(r, alpha, a, b)
    exposure = alpha + col("observed_days")
    pace = (
        log_gamma(r + repeats)
        - log_gamma(r)
        + r * log(alpha)
        - (r + repeats) * log(exposure)
    )
    staying = (
        log_gamma(b + repeats)
        - log_gamma(b)
        + log_gamma(a + b)
        - log_gamma(a + b + repeats)
    )
    either_fate = greatest(left, lit(0.0)) + log1p(exp(-F.abs(left)))
    start = {"r": 1.0, "alpha": 60.0, "a": 1.0, "b": 5.0}
    return maximise_likelihood(materialize(kinds), pace + staying + either_fate, start)


def _fit_spend(patterns: DataFrame) -> Fit:
    revenue = col("revenue")
    purchases = col("repeat_purchases") + 1
    paying = patterns.where(revenue > 0)
    kinds = paying.groupBy("repeat_purchases", "revenue").agg(
        count("*").alias("weight")
    )
    # Mean spend is finite only for q > 1, so it is the excess over 1 that is fitted.
    shape = col("p") * purchases
    q = col("q_excess") + 1
    v = col("v")
    log_likelihood = (
        log_gamma(shape + q)
        - log_gamma(shape)
        - log_gamma(q)
        + q * log(v)
        + (shape - 1) * log(revenue)
        - (shape + q) * log(v + revenue)
    )
    typical_spend = paying.agg(exp(avg(log(revenue / purchases)))).first()[0] or 1.0
    return maximise_likelihood(
        materialize(kinds),
        log_likelihood,
        {"p": 2.0, "q_excess": 2.0, "v": typical_spend},
    )


@dataclass(frozen=True)
class LifetimeModel:
    """The fitted parameters, under the names they have in the papers, and how their fit ended.

    Time is in days. A parameter is `at_limit` if the data do not bound it, as when nobody ever came back.
    """

    r: float
    alpha: float
    a: float
    b: float
    p: float
    q: float
    v: float
    settled: bool = True
    at_limit: tuple[str, ...] = ()

    @classmethod
    def fit(cls, patterns: DataFrame) -> LifetimeModel:
        """Fit both models to `purchase_patterns` by maximum likelihood."""
        purchases, spend = run_concurrently(
            patterns.sparkSession,
            lambda: _fit_purchases(patterns),
            lambda: _fit_spend(patterns),
        )
        p, q_excess, v = spend.parameters.values()
        ending = {
            "settled": purchases.settled and spend.settled,
            "at_limit": purchases.at_limit + spend.at_limit,
        }
        return cls(**purchases.parameters, p=p, q=q_excess + 1, v=v, **ending)

    def probability_active(self) -> Column:
        """The chance that a customer has not left."""
        return 1 / (
            1 + exp(_dropout_log_odds(*map(lit, (self.r, self.alpha, self.a, self.b))))
        )

    def expected_spend(self) -> Column:
        """Spend per purchase: the customer's own mean, drawn towards everyone's the less they have bought."""
        revenue = greatest("revenue", lit(0.0))
        purchases = col("repeat_purchases") + 1
        return self.p * (self.v + revenue) / (self.p * purchases + self.q - 1)

    def _purchases_if_active(self, weight_by_days: Mapping[int, float]) -> Column:
        """A weighted sum, over several horizons, of the purchases expected from a customer who has not left."""
        register_module_by_value(purchase_outlook.__name__)
        expected_purchases = purchase_outlook.expected_purchases
        leave = self.a

        @pandas_udf("double")
        def weighted_sum(
            shape: pd.Series, rate: pd.Series, stay: pd.Series
        ) -> pd.Series:
            posterior = (shape.to_numpy(), rate.to_numpy(), leave, stay.to_numpy())
            terms = (
                weight * expected_purchases(*posterior, days)
                for days, weight in weight_by_days.items()
            )
            return pd.Series(sum(terms))

        repeats = col("repeat_purchases")
        return weighted_sum(
            self.r + repeats, self.alpha + col("observed_days"), self.b + repeats
        )

    def forecast(
        self,
        patterns: DataFrame,
        months: int = HORIZON_MONTHS,
        discount_rate: float = MONTHLY_DISCOUNT_RATE,
    ) -> DataFrame:
        """Add ``probability_active``, ``expected_purchases``, ``expected_spend`` and ``predicted_clv``."""
        # Discounting each month's purchases equals weighting the running totals by the drops between factors.
        factors = [*discount_factors(months, discount_rate), 0.0]
        drops = {
            (month + 1) * DAYS_PER_MONTH: factors[month] - factors[month + 1]
            for month in range(months)
        }
        alike = ["repeat_purchases", "observed_days"]
        outlooks = (
            patterns.select(*alike)
            .distinct()
            .withColumns(
                {
                    "plain": self._purchases_if_active({months * DAYS_PER_MONTH: 1.0}),
                    "discounted": self._purchases_if_active(drops),
                }
            )
        )
        active = self.probability_active()
        spend = self.expected_spend()
        return (
            Lookup.of(outlooks, *alike)
            .add_to(patterns)
            .select(
                *patterns.columns,
                active.alias("probability_active"),
                (active * col("plain")).alias("expected_purchases"),
                spend.alias("expected_spend"),
                (active * col("discounted") * spend).alias("predicted_clv"),
            )
        )


def backtest(lines: DataFrame, months: int = 6, top_group: int = 7) -> DataFrame:
    """Fit on all but the last months, and set the forecast for them beside what customers then really did.

    One row per number of repeat purchases before the cutoff; the row of `top_group` includes all higher ones.
    ``steady_purchases`` is the plain projection, in which everyone keeps their pace, and the two ``_error`` columns
    sum each customer's squared error in purchases.
    """
    day = col("invoice_date").cast("date")
    cutoff = date_sub(lit(lines.agg(F.max(day)).first()[0]), months * DAYS_PER_MONTH)
    patterns = summarise_purchases(lines.where(day <= cutoff), end=cutoff)
    forecast = LifetimeModel.fit(patterns).forecast(patterns, months, discount_rate=0.0)
    later = (
        lines.where(day > cutoff)
        .groupBy("customer_id")
        .agg(
            count_distinct(day).alias("later_purchases"),
            F.sum("total_price").cast("double").alias("later_revenue"),
        )
    )
    steady = safe_divide("repeat_purchases", "observed_days", default=0) * (
        months * DAYS_PER_MONTH
    )
    return (
        forecast.join(later, "customer_id", "left")
        .fillna(0, ["later_purchases", "later_revenue"])
        .groupBy(least("repeat_purchases", lit(top_group)).alias("repeat_purchases"))
        .agg(
            count("*").alias("customers"),
            F.sum("expected_purchases").alias("predicted_purchases"),
            F.sum("later_purchases").alias("actual_purchases"),
            F.sum("predicted_clv").alias("predicted_revenue"),
            F.sum("later_revenue").alias("actual_revenue"),
            F.sum(steady).alias("steady_purchases"),
            F.sum((col("expected_purchases") - col("later_purchases")) ** 2).alias(
                "model_error"
            ),
            F.sum((steady - col("later_purchases")) ** 2).alias("steady_error"),
        )
    )

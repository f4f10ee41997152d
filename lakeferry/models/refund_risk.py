"""Estimate the probability that a shipped line is refunded.

The model is a credibility estimate: the refund rate of the line's shipping channel multiplied by a
product factor. The factor is the ratio of the product's observed refunds to those expected from
its channel mix, with more shrinkage towards 1 for low-volume products. The shrinkage strength is
estimated from the between-product variance, so there are no hyperparameters to tune.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.columns import fill_null
from lakeferry.marts.labels import YES
from lakeferry.marts.refunds import (
    LINE_KEY,
    filter_post_shipment_refunds,
    with_order_id,
)
from lakeferry.operators.joins import lookup_join
from lakeferry.sources.versioned import VersionedTable
from lakeferry.workspace import checkpoint_eagerly

# Lower bound on the between-product variance, for when the data shows none.
_MIN_VARIANCE = 1e-6


def labelled_lines(shipments: DataFrame, refunds: DataFrame) -> DataFrame:
    """Return distinct shipped lines with ``first_shipped``, ``self_sent`` and ``refunded``."""
    shipped_lines = with_order_id(shipments).select(
        *LINE_KEY, "stat_date", F.col("is_selfsend").eqNullSafe(YES).alias("self_sent")
    )
    refunded_lines = filter_post_shipment_refunds(refunds).select(
        *LINE_KEY, F.lit(True).alias("refund")
    )
    return (
        shipped_lines.unionByName(refunded_lines, allowMissingColumns=True)
        .dropna(subset=LINE_KEY)
        .filter("order_id != ''")
        .groupBy(*LINE_KEY)
        .agg(
            F.min("stat_date").alias("first_shipped"),
            F.max("self_sent").alias("self_sent"),
            (F.count("refund") > 0).alias("refunded"),
        )
        .dropna(subset="first_shipped")
    )


@dataclass(frozen=True)
class RefundRiskModel:
    """Base refund rates for the two shipping channels and a ``factor`` per ``product_id``."""

    self_sent_rate: float
    marketplace_rate: float
    factors: DataFrame

    @classmethod
    def fit(cls, lines: DataFrame) -> "RefundRiskModel":
        """Fit the model in a single pass over the output of :func:`labelled_lines`."""
        is_self_sent = F.col("self_sent")
        is_refunded = F.col("refunded")
        count_exprs = {
            "own_lines": F.count_if(is_self_sent),
            "own_refunds": F.count_if(is_self_sent & is_refunded),
            "other_lines": F.count_if(~is_self_sent),
            "other_refunds": F.count_if(~is_self_sent & is_refunded),
        }
        product_counts = checkpoint_eagerly(
            lines.groupBy("product_id").agg(
                *(expr.alias(name) for name, expr in count_exprs.items())
            )
        )
        totals = product_counts.agg(
            *(fill_null(F.sum(name), 0).alias(name) for name in count_exprs)
        ).first()
        self_sent_rate = (totals.own_refunds + 1) / (totals.own_lines + 2)
        marketplace_rate = (totals.other_refunds + 1) / (totals.other_lines + 2)

        observed = F.col("own_refunds") + F.col("other_refunds")
        expected_self_sent = F.col("own_lines") * self_sent_rate
        expected_marketplace = F.col("other_lines") * marketplace_rate
        expected = expected_self_sent + expected_marketplace
        sampling_variance = expected_self_sent * (
            1 - self_sent_rate
        ) + expected_marketplace * (1 - marketplace_rate)
        # Method of moments, weighted so that a few best sellers do not dominate the estimate.
        weight = 1 / (1 + expected) ** 2
        excess_variance = F.sum(
            weight * ((observed - expected) ** 2 - sampling_variance)
        )
        (variance,) = product_counts.agg(
            excess_variance / F.sum(weight * expected**2)
        ).first()
        prior_strength = 1 / max(variance or 0.0, _MIN_VARIANCE)

        factor = (observed + prior_strength) / (expected + prior_strength)
        return cls(
            self_sent_rate,
            marketplace_rate,
            product_counts.select("product_id", factor.alias("factor")),
        )

    def save(self, table: VersionedTable) -> None:
        """Store the model as the latest commit of ``table``."""
        table.overwrite(
            self.factors, {"rates": [self.self_sent_rate, self.marketplace_rate]}
        )

    @classmethod
    def load(cls, table: VersionedTable) -> "RefundRiskModel":
        """Load the model most recently saved to ``table``."""
        commit = table.existing_commit()
        return cls(*commit.properties["rates"], commit.rows.read())

    def score(self, lines: DataFrame) -> DataFrame:
        """Add each line's ``risk``, using the channel's base rate for unseen products."""
        base_rate = F.when(F.col("self_sent"), self.self_sent_rate).otherwise(
            self.marketplace_rate
        )
        risk = F.least(base_rate * fill_null("factor", 1.0), F.lit(1.0))
        lines_with_factor = lookup_join(lines, self.factors, ["product_id"])
        return lines_with_factor.withColumn("risk", risk).drop("factor")

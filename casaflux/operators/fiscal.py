"""Income declarations of hosts, and the screen for undeclared rental income."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from casaflux.operators.common import latest_by


def latest_declarations(declarations: DataFrame) -> DataFrame:
    """Each host's effective declaration per tax year: the last filed, amendments included."""
    return latest_by(declarations, ["host_id", "tax_year"], ["filed_at", "declaration_id"], count_as="filings") \
        .select("host_id", "tax_year", "declaration_id", "declared_income", "filed_at", "kind", "filings")


def flag_undeclared_income(latest: DataFrame, effective: DataFrame, nights: int = 60,
                           tolerance: float = 0.8, tax_year: int = 2026) -> DataFrame:
    """Hosts with no declaration, or one below `tolerance` of the income their rates suggest.

    A flag is a lead for review, not a finding.
    """
    hosts = latest.filter(F.col("host_id").isNotNull()).groupBy("host_id").agg(
        F.count(F.lit(1)).alias("listings"),
        (F.coalesce(F.sum("rate"), F.lit(0)) * F.lit(nights)).cast("decimal(24,2)").alias("estimate"))
    year = effective.filter(F.col("tax_year") == tax_year).select("host_id", F.col("declared_income").alias("declared"))
    out = hosts.join(year, "host_id", "left")
    flag = (F.when(F.col("declared").isNull(), "undeclared")
            .when(F.col("declared") < F.lit(str(tolerance)).cast("decimal(10,6)") * F.col("estimate"), "under").otherwise("ok"))
    return out.select("host_id", "listings", "estimate", "declared", flag.alias("flag"))

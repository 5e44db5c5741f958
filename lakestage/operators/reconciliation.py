"""Reconciliations: ids between the registry and the extracts, row counts
between layers, and the new summary against the stored one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakestage.schemas import SUMMARY_KEYS


def id_reconciliation(registry_ids: DataFrame, extract_ids: DataFrame, key: str = "dol_vehicle_id") -> DataFrame:
    """Distinct ids in both sources, only the registry, or only the extracts.

    Ids are tagged with a bit per source and OR-ed per id in one aggregation
    (map-side combined), instead of joining two distinct sets.  The three
    statuses always appear, with zero when empty.
    """
    tagged = registry_ids.select(F.col(key).alias("id"), F.lit(1).alias("src")).unionByName(
        extract_ids.select(F.col(key).alias("id"), F.lit(2).alias("src"))
    ).filter(F.col("id").isNotNull())
    per_id = tagged.groupBy("id").agg(F.bit_or("src").alias("mask"))
    totals = per_id.agg(
        F.count_if(F.col("mask") == 3).alias("both"),
        F.count_if(F.col("mask") == 1).alias("registry_only"),
        F.count_if(F.col("mask") == 2).alias("extract_only"),
    )
    return totals.select(
        F.expr("stack(3, 'both', both, 'registry_only', registry_only, "
               "'extract_only', extract_only) AS (status, vehicle_ids)")
    )


def counts_by_year(df: DataFrame, name: str, measure: str | None = None) -> DataFrame:
    """Rows (or the sum of ``measure``) per model year, null year included."""
    value = F.count(F.lit(1)) if measure is None else F.sum(measure)
    return df.groupBy("model_year").agg(value.cast("bigint").alias(name))


def full_outer_by_year(frames: list[DataFrame]) -> DataFrame:
    """Full outer join of per-year count frames on a null-safe model year."""
    out = frames[0]
    for nxt in frames[1:]:
        joined = out.join(nxt, out["model_year"].eqNullSafe(nxt["model_year"]), "full_outer")
        year = F.coalesce(out["model_year"], nxt["model_year"]).alias("model_year")
        others = [c for c in out.columns if c != "model_year"] + [c for c in nxt.columns if c != "model_year"]
        out = joined.select(year, *[F.col(c) for c in others])
    return out


def layer_counts(raw: DataFrame, landing: DataFrame, curated: DataFrame, summary: DataFrame) -> DataFrame:
    """Rows per model year in each layer; losses between stages show as gaps.

    Each layer is reduced to one row per year before the joins, so the joins
    see a few dozen rows.
    """
    frames = [
        counts_by_year(raw, "raw_rows"),
        counts_by_year(landing, "landing_rows"),
        counts_by_year(curated, "curated_rows"),
        counts_by_year(summary, "summary_vehicles", "total_vehicles"),
    ]
    joined = full_outer_by_year(frames)
    raw_years = frames[0].select("model_year")
    kept = joined.join(raw_years, joined["model_year"].eqNullSafe(raw_years["model_year"]), "left_semi")
    return kept.select(
        "model_year", "raw_rows",
        F.coalesce("landing_rows", F.lit(0)).alias("landing_rows"),
        F.coalesce("curated_rows", F.lit(0)).alias("curated_rows"),
        F.coalesce("summary_vehicles", F.lit(0)).cast("bigint").alias("summary_vehicles"),
    )


def stored_summary_latest(stored: DataFrame) -> DataFrame:
    """One stored row per group: the largest count, then the largest mean."""
    best = F.max(F.struct(F.col("total_vehicles"), F.col("avg_electric_range")))
    return stored.groupBy(*SUMMARY_KEYS).agg(best.alias("_b")).select(
        *SUMMARY_KEYS, F.col("_b.total_vehicles").alias("total_vehicles"),
        F.col("_b.avg_electric_range").alias("avg_electric_range"),
    )


def summary_changes(new: DataFrame, stored: DataFrame, rel_tol: float = 1e-9) -> DataFrame:
    """Groups added, removed or changed between the stored and the new summary."""
    old = stored_summary_latest(stored).select(
        *[F.col(k).alias(f"o_{k}") for k in SUMMARY_KEYS],
        F.col("total_vehicles").alias("old_total"), F.col("avg_electric_range").alias("old_avg"),
    )
    cur = new.select(
        *[F.col(k).alias(f"n_{k}") for k in SUMMARY_KEYS],
        F.col("total_vehicles").alias("new_total"), F.col("avg_electric_range").alias("new_avg"),
    )
    cond = None
    for k in SUMMARY_KEYS:
        c = F.col(f"o_{k}").eqNullSafe(F.col(f"n_{k}"))
        cond = c if cond is None else cond & c
    joined = old.join(cur, cond, "full_outer")
    in_old = F.col("old_total").isNotNull()
    in_new = F.col("new_total").isNotNull()
    same_avg = F.coalesce(
        F.abs(F.col("old_avg") - F.col("new_avg"))
        <= F.lit(rel_tol) * F.greatest(F.abs("old_avg"), F.abs("new_avg")),
        F.col("old_avg").isNull() & F.col("new_avg").isNull(),
    )
    change = (
        F.when(in_old & ~in_new, F.lit("removed"))
        .when(~in_old & in_new, F.lit("added"))
        .when((F.col("old_total") != F.col("new_total")) | ~same_avg, F.lit("changed"))
    )
    return joined.select(
        *[F.coalesce(F.col(f"n_{k}"), F.col(f"o_{k}")).alias(k) for k in SUMMARY_KEYS],
        change.alias("change"), "old_total", "new_total", "old_avg", "new_avg",
    ).filter(F.col("change").isNotNull())


def summary_year_drift(new: DataFrame, stored: DataFrame) -> DataFrame:
    """Per model year: vehicles and groups in the stored and the new summary.

    Both sides are reduced to one row per year before the join.
    """
    def per_year(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("model_year").agg(
            F.sum("total_vehicles").cast("bigint").alias(f"{prefix}_vehicles"),
            F.count(F.lit(1)).alias(f"{prefix}_groups"),
        )

    joined = full_outer_by_year([per_year(stored, "stored"), per_year(new, "new")])
    filled = [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
              for c in ("stored_vehicles", "stored_groups", "new_vehicles", "new_groups")]
    return joined.select("model_year", *filled).withColumn(
        "vehicle_change", F.col("new_vehicles") - F.col("stored_vehicles")
    )

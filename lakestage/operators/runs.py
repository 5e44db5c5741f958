"""Operators over the stage log of the layered load (one row per attempt)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakestage.functions.text import trim_text

# Stages of a run in the order they execute.
STAGE_ORDER = ("workload", "landing", "curated", "functional", "export_csv", "export_documents")
LAYER_STAGES = ("workload", "landing", "curated", "functional")
_IDENTIFIER = r"^[a-z][a-z0-9_]*\z"


def stage_label(stage: Column) -> Column:
    """Stage label as compared: trimmed of U+0020 spaces and lower-cased."""
    return F.lower(trim_text(stage))


def stage_index(stage: Column) -> Column:
    """0-based position of a stage in the run order, null for an unknown label."""
    order = F.array(*[F.lit(s) for s in STAGE_ORDER])
    pos = F.array_position(order, stage_label(stage))
    return F.when(pos > 0, (pos - 1).cast("int"))


def _bit(position: Column) -> Column:
    """The integer with only bit ``position`` set."""
    return F.pow(F.lit(2), position).cast("int")


def restart_plan(log: DataFrame) -> DataFrame:
    """For each unfinished run, the stage to resume at.

    A stage is done when any of its attempts succeeded.  A run starts at its
    earliest logged stage; the next stage is the first one from there that is
    not done.  ``attempts_so_far`` counts distinct attempts logged for that
    stage; ``was_stopped`` tells whether an attempt with the run's latest
    start time never finished.  Two small aggregations: per (run, stage), then
    per run, both with map-side partial aggregation.
    """
    staged = log.select(
        "run_id", stage_index(F.col("stage")).alias("idx"), "attempt", "outcome",
        "started_at", "finished_at",
    )
    per_stage = (
        staged.filter(F.col("idx").isNotNull())
        .groupBy("run_id", "idx")
        .agg(
            F.bool_or(F.coalesce(F.col("outcome") == F.lit("succeeded"), F.lit(False))).alias("done"),
            F.count_distinct("attempt").alias("attempts"),
        )
    )
    per_run = per_stage.groupBy("run_id").agg(
        F.min("idx").alias("first_idx"),
        F.bit_or(F.when(F.col("done"), _bit(F.col("idx"))).otherwise(0)).alias("done_mask"),
        F.map_from_entries(F.collect_list(F.struct("idx", "attempts"))).alias("attempts_by_stage"),
    )
    stopped = staged.groupBy("run_id").agg(
        F.max(F.struct(F.col("started_at"), F.col("finished_at").isNull().alias("open")))
        .getField("open").alias("was_stopped")
    )
    remaining = F.filter(
        F.sequence(F.col("first_idx"), F.lit(len(STAGE_ORDER) - 1)),
        lambda i: F.col("done_mask").bitwiseAND(_bit(i)) == 0,
    )
    order = F.array(*[F.lit(s) for s in STAGE_ORDER])
    with_next = per_run.withColumn("next_idx", F.get(remaining, 0)).filter(F.col("next_idx").isNotNull())
    return with_next.join(stopped, "run_id", "left").select(
        "run_id",
        F.get(order, F.col("next_idx")).alias("next_stage"),
        F.coalesce(F.try_element_at(F.col("attempts_by_stage"), F.col("next_idx")), F.lit(0))
        .cast("int").alias("attempts_so_far"),
        F.coalesce(F.col("was_stopped"), F.lit(False)).alias("was_stopped"),
    )


def layer_locations(log: DataFrame) -> DataFrame:
    """Database name and storage location of each run's layers.

    env and username are trimmed and lower-cased and must be safe identifiers;
    base_path is trimmed and loses trailing slashes and must not be empty.
    Unsafe or missing values give ``valid = false`` and null names.
    """
    env = F.lower(trim_text("env"))
    user = F.lower(trim_text("username"))
    base = F.regexp_replace(trim_text("base_path"), r"/+\z", "")
    layer = stage_label(F.col("stage"))
    rows = log.select(
        "run_id", layer.alias("layer"), env.alias("env"), user.alias("username"), base.alias("base")
    ).filter(F.col("layer").isin(*LAYER_STAGES))
    per_layer = rows.groupBy("run_id", "layer").agg(
        F.min("env").alias("env"), F.min("username").alias("username"), F.min("base").alias("base")
    )
    valid = F.coalesce(
        F.regexp_like(F.col("env"), F.lit(_IDENTIFIER))
        & F.regexp_like(F.col("username"), F.lit(_IDENTIFIER))
        & (F.col("base") != F.lit("")),
        F.lit(False),
    )
    database = F.concat(F.col("env"), F.lit("_"), F.col("layer"))
    location = F.concat(F.col("base"), F.lit("/"), F.col("username"), F.lit("/datalake/"), database)
    return per_layer.select(
        "run_id", "layer", valid.alias("valid"),
        F.when(valid, database).alias("database"), F.when(valid, location).alias("location"),
    )


def stage_timings(log: DataFrame) -> DataFrame:
    """Per stage: attempts, failures, stopped attempts, and the median and
    longest run time in seconds of finished attempts.  Repeated log rows
    count once."""
    rows = log.dropDuplicates().select(
        stage_label(F.col("stage")).alias("stage"), "outcome",
        F.col("finished_at").isNull().alias("stopped"),
        (F.unix_micros(F.col("finished_at").cast("timestamp"))
         - F.unix_micros(F.col("started_at").cast("timestamp"))).alias("_us"),
    ).filter(F.col("stage").isin(*STAGE_ORDER))
    seconds = F.col("_us") / F.lit(1e6)
    return rows.groupBy("stage").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("outcome") == F.lit("failed")).alias("failures"),
        F.count_if("stopped").alias("stopped"),
        F.median(seconds).alias("median_seconds"),
        F.max(seconds).alias("max_seconds"),
    )

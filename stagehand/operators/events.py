"""Object-created notifications: validation, flattening, routing and delivery checks.

Bodies are parsed once into Spark's VARIANT type, which keeps JSON types, so
"Records is an array" and "name is a string" are exact checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stagehand.functions.routing import DEFAULT_FEEDS, Feed, route_key
from stagehand.functions.timeparse import iso_to_utc

LATE_AFTER_SECONDS = 3600


def _type_of(v: F.Column) -> F.Column:
    return F.schema_of_variant(v)


def _parsed(arrivals: DataFrame) -> DataFrame:
    v = F.try_parse_json(F.col("body"))
    recs = F.try_variant_get(F.col("_v"), "$.Records", "variant")
    return (
        arrivals.withColumn("_v", v)
        .withColumn("_is_object", F.coalesce(_type_of(F.col("_v")).startswith("OBJECT"), F.lit(False)))
        .withColumn(
            "_has_records",
            F.col("_is_object")
            & F.coalesce(F.array_contains(F.json_object_keys("body"), "Records"), F.lit(False)),
        )
        .withColumn(
            "_records",
            F.when(
                F.col("_has_records") & F.coalesce(_type_of(recs).startswith("ARRAY"), F.lit(False)),
                F.try_variant_get(F.col("_v"), "$.Records", "array<variant>"),
            ),
        )
    )


def _is_string(v: F.Column, path: str) -> F.Column:
    return F.coalesce(_type_of(F.try_variant_get(v, path, "variant")) == "STRING", F.lit(False))


def event_validation(arrivals: DataFrame) -> DataFrame:
    """200 well-formed, 400 invalid (not a JSON object or no Records), 500 broken."""
    p = _parsed(arrivals)
    elements_ok = F.forall(
        F.col("_records"),
        lambda r: _is_string(r, "$.s3.bucket.name") & _is_string(r, "$.s3.object.key"),
    )
    status = (
        F.when(~F.col("_has_records"), F.lit(400))
        .when(F.col("_records").isNull(), F.lit(500))
        .when(~elements_ok, F.lit(500))
        .otherwise(F.lit(200))
    )
    return p.select(
        "event_id",
        status.cast("int").alias("status_code"),
        F.when(F.col("_records").isNotNull(), F.size("_records")).cast("int").alias("record_count"),
    )


def event_records(arrivals: DataFrame) -> DataFrame:
    """One row per element of Records, with bucket, decoded key, sequencer and event time."""
    p = _parsed(arrivals).where(F.col("_records").isNotNull())
    exploded = p.select(
        "event_id", "received_at", F.posexplode("_records").alias("record_pos", "_r")
    )
    raw_key = F.try_variant_get(F.col("_r"), "$.s3.object.key", "string")
    return exploded.select(
        "event_id",
        F.col("record_pos").cast("int").alias("record_pos"),
        "received_at",
        F.try_variant_get(F.col("_r"), "$.s3.bucket.name", "string").alias("bucket"),
        raw_key.alias("raw_key"),
        F.try_url_decode(raw_key).alias("object_key"),
        F.try_variant_get(F.col("_r"), "$.s3.object.sequencer", "string").alias("sequencer"),
        iso_to_utc(F.try_variant_get(F.col("_r"), "$.eventTime", "string")).alias("event_time"),
    )


def route_files(records: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Target table or skip reason for every record with a bucket and a decoded key."""
    name, table, reason = route_key(F.col("object_key"), feeds)
    return records.where(F.col("bucket").isNotNull() & F.col("object_key").isNotNull()).select(
        "event_id",
        "record_pos",
        "object_key",
        name.alias("file_name"),
        table.alias("target_table"),
        reason.alias("reason"),
    )


def unrouted_files(listing: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS) -> DataFrame:
    """Listed objects no feed would load, with the reason; keys compared as listed."""
    _, table, reason = route_key(F.col("object_key"), feeds)
    return listing.select("object_id", "bucket", "object_key", reason.alias("reason"), table.alias("_t")).where(
        F.col("_t").isNull()
    ).drop("_t")


def duplicate_deliveries(arrivals: DataFrame) -> DataFrame:
    """Groups of byte-identical bodies (with a non-empty Records array) delivered twice or more."""
    p = (
        _parsed(arrivals)
        .where(F.size("_records") > 0)
        .select("event_id", "received_at", "body", F.sha2("body", 256).alias("_h"))
    )
    # Count deliveries per digest first (a small fixed-size key), then gather
    # event ids only for bodies delivered more than once.  Grouping on the
    # body itself as well keeps the result exact.
    repeated = p.groupBy("_h").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("_h")
    return (
        p.join(repeated, "_h", "left_semi")
        .groupBy("_h", "body")
        .agg(
            F.min_by("event_id", F.struct("received_at", "event_id")).alias("first_event_id"),
            F.array_sort(F.collect_list("event_id")).alias("event_ids"),
            F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
            F.min("received_at").alias("first_received_at"),
            F.max("received_at").alias("last_received_at"),
        )
        .where(F.col("n_deliveries") >= 2)
        .drop("_h", "body")
    )


def landed_backlog(
    arrivals: DataFrame, listing: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS
) -> DataFrame:
    """Listed objects that no notification record names (bucket, decoded key, sequencer)."""
    named = event_records(arrivals).select(
        F.col("bucket").alias("_b"), F.col("object_key").alias("_k"), F.col("sequencer").alias("_s")
    )
    cond = (
        (F.col("bucket") == F.col("_b"))
        & (F.col("object_key") == F.col("_k"))
        & (F.col("sequencer") == F.col("_s"))
    )
    _, table, _ = route_key(F.col("object_key"), feeds)
    return listing.join(named, cond, "left_anti").select(
        "object_id", "bucket", "object_key", "uploaded_at", table.alias("routed_table")
    )


def _latency(records: DataFrame) -> F.Column:
    return F.timestamp_diff("MICROSECOND", records.event_time, records.received_at) / F.lit(
        1_000_000.0
    )


def arrival_latency_by_day(arrivals: DataFrame) -> DataFrame:
    """Per UTC delivery day: records, mean and max delay in seconds, and records over an hour late."""
    recs = event_records(arrivals).where(F.col("event_time").isNotNull())
    recs = recs.withColumn("_lat", _latency(recs))
    return recs.groupBy(F.to_date("received_at").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_records"),
        F.avg("_lat").alias("mean_latency_s"),
        F.max("_lat").cast("double").alias("max_latency_s"),
        F.count_if(F.col("_lat") > LATE_AFTER_SECONDS).cast("bigint").alias("n_late"),
    )


def approx_arrival_latency_quantiles(
    arrivals: DataFrame, feeds: tuple[Feed, ...] = DEFAULT_FEEDS, accuracy: int = 10_000
) -> DataFrame:
    """Exact record count and approximate p50/p90/p99 delay per target table.

    ``percentile_approx`` keeps a mergeable summary per group; an accuracy of
    10,000 bounds the rank error at 1/10,000 of the group size.
    """
    recs = event_records(arrivals).where(F.col("event_time").isNotNull())
    recs = recs.withColumn("_lat", _latency(recs))
    routes = route_files(recs, feeds).select("event_id", "record_pos", "target_table")
    joined = recs.join(routes, ["event_id", "record_pos"], "left")
    q = F.percentile_approx("_lat", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("target_table")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_records"), q.alias("_q"))
        .select(
            "target_table",
            "n_records",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
            F.col("_q")[2].cast("double").alias("p99"),
        )
    )


def delivery_order() -> list[F.Column]:
    """Notification records are processed in this order."""
    return [F.col("received_at"), F.col("event_id"), F.col("record_pos")]


def first_in_delivery_order(df: DataFrame, key: str) -> DataFrame:
    """Rows that are the first in delivery order for their ``key``."""
    w = Window.partitionBy(key).orderBy(*delivery_order())
    return df.withColumn("_first", F.row_number().over(w) == 1)

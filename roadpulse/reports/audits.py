"""Data quality audits for dimension tables, enrichment output and topics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_arrays,
    octet_length,
    schema_of_variant,
    shiftright,
    substring,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from roadpulse import schemas
from roadpulse.functions.clock import HOUR, MINUTE, period_start
from roadpulse.functions.json_limits import enforce_parser_limits
from roadpulse.functions.payloads import decode_payload
from roadpulse.functions.rules import expected_gear
from roadpulse.operators.joins import join_summary
from roadpulse.operators.ordering import with_previous
from roadpulse.operators.registry import Dimensions
from roadpulse.schemas import POSITION


def find_dimension_problems(
    registry: DataFrame, models: DataFrame, colors: DataFrame
) -> DataFrame:
    """Find duplicate, conflicting and incomplete registry rows per car, plus unreferenced models and colors."""
    model_ids = models.select(col("model_id").alias("car_model"))
    color_ids = colors.select("color_id")
    count_exprs = {
        "repeated_row": F.sum("count") - count("*"),
        "conflicting_rows": when(count("*") > 1, count("*")),
        "missing_driver": count_if(col("driver_id").isNull()),
        "unknown_model": count_if(col("has_model").isNull()),
        "unknown_color": count_if(col("has_color").isNull()),
    }
    problems = (
        registry.groupBy(*schemas.CAR.names)
        .count()
        .join(model_ids.withColumn("has_model", lit(True)), "car_model", "left")
        .join(color_ids.withColumn("has_color", lit(True)), "color_id", "left")
        .groupBy(col("car_id").alias("subject_id"))
        .agg(*(expr.alias(problem) for problem, expr in count_exprs.items()))
        .unpivot("subject_id", list(count_exprs), "problem", "n_rows")
        .where(col("n_rows") > 0)
        .select("problem", "subject_id", "n_rows")
    )
    for problem, ids in (("unused_model", model_ids), ("unused_color", color_ids)):
        unused_ids = ids.join(
            registry.select(ids.columns).distinct(), ids.columns, "left_anti"
        )
        problems = problems.union(unused_ids.select(lit(problem), *ids.columns, lit(0)))
    return problems


def find_enrichment_count_mismatches(
    readings: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Find car ids whose readings are dropped or fanned out by enrichment, with the reason and both row counts."""
    registry_counts = dimensions.cars.groupBy("car_id").agg(
        count("*").alias("n_registered")
    )
    catalog_counts = (
        dimensions.catalog().groupBy("car_id").agg(count("*").alias("n_usable"))
    )
    reason = (
        when(col("car_id").isNull(), "no_car_id")
        .when(col("n_registered").isNull(), "unknown_car")
        .when(col("n_usable").isNull(), "broken_lookup")
        .otherwise("multiplied")
    )
    n_out = col("n_in") * zeroifnull("n_usable")
    return (
        readings.groupBy("car_id")
        .agg(count("*").alias("n_in"))
        .join(registry_counts, "car_id", "left")
        .join(catalog_counts, "car_id", "left")
        .select("car_id", reason.alias("reason"), "n_in", n_out.alias("n_out"))
        .where(col("n_out") != col("n_in"))
    )


def find_stale_readings(enriched: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Find enriched readings inconsistent with the dimensions or expected-gear rule, with the reason in ``finding``."""
    catalog = dimensions.catalog()
    vehicle_keys = ["car_id", "brand_name", "model_name", "color_name"]

    def with_match_flag(
        df: DataFrame, join_keys: list[str], flag_column: str
    ) -> DataFrame:
        lookup = catalog.select(join_keys).distinct().withColumn(flag_column, lit(True))
        return join_summary(df, lookup, join_keys, "left", null_safe=True)

    readings = enriched.where(col("car_id").isNotNull())
    # Apply the strictest check first, so only the few failing rows go through the joins that classify them.
    mismatches = with_match_flag(
        readings, [*vehicle_keys, "driver_id"], "driver_fits"
    ).where(col("driver_fits").isNull() | (col("expected_gear") != expected_gear()))
    finding = (
        when(col("car_is_known").isNull(), "unknown_car")
        .when(col("vehicle_fits").isNull(), "stale_vehicle")
        .when(col("driver_fits").isNull(), "stale_driver")
        .otherwise("wrong_expected_gear")
    )
    flagged = with_match_flag(
        with_match_flag(mismatches, vehicle_keys, "vehicle_fits"),
        ["car_id"],
        "car_is_known",
    )
    return flagged.select(*enriched.columns, finding.alias("finding"))


def offset_gaps(records: DataFrame) -> DataFrame:
    """Find missing offset ranges in each partition, with the timestamps of the records before and after."""
    offset = col("msg_offset")
    previous_offset = col("offset_before")
    bucket_keys = [["msg_partition", shiftright(offset, bits)] for bits in (16, 40)]
    gaps = with_previous(
        records.select(*POSITION, "msg_time"),
        levels=[*bucket_keys, ["msg_partition"]],
        order=["msg_offset"],
        columns={"offset_before": "msg_offset", "time_before": "msg_time"},
        keep=offset > previous_offset + 1,
    )
    return gaps.select(
        "msg_partition",
        (previous_offset + 1).alias("first_missing"),
        (offset - 1).alias("last_missing"),
        (offset - 1 - previous_offset).alias("n_missing"),
        "time_before",
        col("msg_time").alias("time_after"),
    )


def hourly_load(records: DataFrame) -> DataFrame:
    """Compute hourly record and byte totals and peak records per minute, overall and for the busiest partition."""
    n_bytes = zeroifnull(octet_length("msg_key")) + zeroifnull(
        octet_length("msg_value")
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_records", "n_bytes")]
    return (
        records.groupBy(
            period_start("msg_time", MINUTE).alias("minute_start"), "msg_partition"
        )
        .agg(count("*").alias("n_records"), F.sum(n_bytes).alias("n_bytes"))
        .groupBy("minute_start")
        .agg(*sum_exprs, F.max("n_records").alias("in_busiest_partition"))
        .groupBy(period_start("minute_start", HOUR).alias("hour_start"))
        .agg(
            *sum_exprs,
            F.max("n_records").alias("peak_per_minute"),
            F.max("in_busiest_partition").alias("partition_peak_per_minute"),
        )
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Profile top-level sensor message fields by JSON type, with message counts and first and last seen times."""
    declared_fields = [
        f"{'number' if isinstance(field.dataType, NumericType) else 'string'} {field.name}"
        for field in schemas.READING
    ]
    payload = enforce_parser_limits(decode_payload(), long_numbers_as_text=False)
    fields = try_variant_get(try_parse_json(payload), "$", "map<string, variant>")
    return (
        records.select("msg_time", explode(fields).alias("field_name", "value"))
        .groupBy(
            "field_name",
            substring(schema_of_variant("value"), 1, 3).alias("type_prefix"),
        )
        .agg(
            count("*").alias("n"),
            F.min("msg_time").alias("first"),
            F.max("msg_time").alias("last"),
        )
        .groupBy("field_name", _json_type("type_prefix").alias("json_kind"))
        .agg(
            F.sum("n").alias("n_messages"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .withColumn(
            "is_declared",
            concat_ws(" ", "json_kind", "field_name").isin(declared_fields),
        )
    )


def _json_type(type_prefix: str) -> Column:
    """Map the first three letters of a variant's Spark type name to its JSON type."""
    json_types = {
        "STR": "string",
        "BOO": "boolean",
        "VOI": "null",
        "OBJ": "object",
        "ARR": "array",
    }
    lookup = map_from_arrays(lit(list(json_types)), lit(list(json_types.values())))
    return coalesce(try_element_at(lookup, col(type_prefix)), lit("number"))

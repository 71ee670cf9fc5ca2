"""Jobs that enrich readings and audit the enriched output."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from roadpulse import schemas
from roadpulse.deployment import ENRICHED_TOPIC, Deployment
from roadpulse.functions.clock import utc_date
from roadpulse.operators.as_of import enrich_as_of
from roadpulse.operators.enrichment import enrich
from roadpulse.operators.messages import decode, enriched_messages
from roadpulse.reports.audits import (
    find_enrichment_count_mismatches,
    find_stale_readings,
)
from roadpulse.schemas import POSITION
from roadpulse.session import limit_task_size
from roadpulse.sources.dimensions import read_input_dimensions
from roadpulse.sources.files import Files
from roadpulse.sources.tables import (
    BatchFolder,
    read_table,
    read_tables,
    overwrite_date_partitions,
    stream_table,
)
from roadpulse.sources.topics import FolderTopic
from roadpulse.sources.workspace import resolve_job_folder
from roadpulse.streaming.enrichment import (
    DeferredReadingStore,
    car_state_writer,
    enrichment_writer,
    read_car_states,
)
from roadpulse.streaming.runner import run_available_now


def enrichment_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich the sensor topic as a stream and return the contents of the enriched topic.

    Adds driver, brand, model, color and expected gear to each reading. Readings with no match in the dimensions
    are dropped; ``enrichment_loss_report`` reports these losses.
    """
    deployment = _deployment_with_dimensions(spark, data_dir, folder)
    output = deployment.topic(ENRICHED_TOPIC)
    records = stream_table(spark, data_dir, "sensor_messages")
    writer = enrichment_writer(records, deployment.dimensions.read(), output)
    run_available_now(spark, writer, deployment.progress("enrichment"))
    return decode(output.read(spark), schemas.ENRICHED_READING)


def enrichment_restart_after_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich the topic's first day, stop, merge the registry changes, and resume with the remaining days.

    Each message includes its source partition, offset and run number. An interrupted job resumes in the same run
    with the same dimension data. Records appended to the topic later belong to the second run.
    """
    deployment = Deployment(spark, resolve_job_folder(spark, folder, "enrichment"))
    staging = BatchFolder(f"{deployment.root}/inbox")
    output = deployment.topic(ENRICHED_TOPIC)
    fs = Files(spark, deployment.root)
    first_run_marker = f"{deployment.root}/first-run-finished"
    lineage_schema = StructType(
        [StructField("run_number", IntegerType()), *schemas.RECORD_POSITION]
    )

    def run_enrichment(run_number: int, records: DataFrame) -> None:
        new_records = records.join(
            staging.read(spark, schemas.RECORD_POSITION), list(POSITION), "left_anti"
        )
        staging.write(new_records, f"run-{run_number}-{uuid.uuid4().hex}")
        stream = staging.stream(spark, schemas.TOPIC_RECORD).withColumn(
            "run_number", lit(run_number)
        )
        writer = enrichment_writer(
            stream, deployment.dimensions.read(), output, keep=lineage_schema.names
        )
        run_available_now(spark, writer, deployment.progress("enrichment"))

    sensor_records = read_table(spark, data_dir, "sensor_messages")
    if not fs.exists(first_run_marker):
        deployment.dimensions.load_all(data_dir)
        run_enrichment(
            1,
            sensor_records.where(
                utc_date("msg_time")
                == sensor_records.agg(utc_date(F.min("msg_time"))).first()[0]
            ),
        )
        fs.write_text(first_run_marker, "")
    # The merge is idempotent, so this step needs no completion marker.
    deployment.dimensions.merge_changes(read_table(spark, data_dir, "car_changes"))
    run_enrichment(2, sensor_records)
    return decode(
        output.read(spark), StructType([*lineage_schema, *schemas.ENRICHED_READING])
    )


def parked_readings_replay(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Defer unmatched readings, merge the registry changes, and report which messages match on replay.

    Returns one row per message that was ever deferred. The enriched columns are null until it is ``recovered``.
    """
    deployment = _deployment_with_dimensions(spark, data_dir, folder)
    dimensions = deployment.dimensions
    deferred_store = DeferredReadingStore(
        spark, f"{deployment.root}/parking", deployment.topic(ENRICHED_TOPIC)
    )
    records = stream_table(spark, data_dir, "sensor_messages")
    run_available_now(
        spark,
        deferred_store.enrichment_writer(records, dimensions.read()),
        deployment.progress("enrichment"),
    )

    dimensions.merge_changes(read_table(spark, data_dir, "car_changes"))
    deferred_store.replay(dimensions.read())
    recovered = deferred_store.recovered().withColumn("recovered", lit(True))
    unmatched = deferred_store.parked().withColumn("recovered", lit(False))
    replay_results = recovered.unionByName(unmatched, allowMissingColumns=True)
    return replay_results.select(
        *POSITION, "recovered", *schemas.ENRICHED_READING.names
    )


def enrichment_backfill(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Enrich the full reading archive in batch and write it partitioned by event date.

    A rerun overwrites only the partitions that it has rows for. Returns the full stored table.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    enriched = enrich(readings, read_input_dimensions(spark, data_dir)).withColumn(
        "event_date", utc_date("event_time")
    )
    with limit_task_size(spark, readings.count()):
        return overwrite_date_partitions(
            enriched,
            f"{resolve_job_folder(spark, folder, 'backfill')}/enriched",
            "event_date",
        )


def enrichment_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each archived reading with its car's driver, model and color as of the event time.

    Unlike regular enrichment, this point-in-time join attributes a reading to the driver who had the car then.
    ``valid_from`` identifies the change that applied.
    """
    readings, changes = read_tables(spark, data_dir, "sensor_readings", "car_changes")
    return enrich_as_of(readings, read_input_dimensions(spark, data_dir), changes)


def latest_car_state_stream(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of each car's latest reading from the enriched topic.

    Readings are ordered by event time, so a late-arriving record never overwrites newer state.
    """
    folder = resolve_job_folder(spark, folder, "car-states")
    states = BatchFolder(f"{folder}/states")
    records = stream_table(spark, data_dir, "enriched_messages")
    run_available_now(spark, car_state_writer(records, states), f"{folder}/progress")
    return read_car_states(spark, states).select(schemas.ENRICHED_READING.names)


def enrichment_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the cars whose readings are silently dropped or duplicated by enrichment, with the reason.

    Returns one row per car id whose row count changes, with the count before (``n_in``) and after (``n_out``).
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    return find_enrichment_count_mismatches(
        readings, read_input_dimensions(spark, data_dir)
    )


def stale_enrichment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find enriched messages that no longer match the dimensions and need to be re-enriched.

    ``finding`` is the first of ``unknown_car``, ``stale_vehicle``, ``stale_driver`` and ``wrong_expected_gear`` that
    applies.
    """
    return _find_stale_readings(spark, data_dir).select(*POSITION, "car_id", "finding")


def stale_enrichment_repair(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Re-enrich stale messages and publish them as corrections.

    Returns all corrections published so far. Each includes the partition, offset and audit finding of the record it
    replaces. No record is corrected twice. Messages for cars missing from the dimensions cannot be corrected.
    """
    topic = FolderTopic(
        f"{resolve_job_folder(spark, folder, 'enrichment-repair')}/corrections"
    )
    lineage_schema = StructType(
        [*schemas.RECORD_POSITION, StructField("finding", StringType())]
    )
    stale = _find_stale_readings(spark, data_dir).select(
        *lineage_schema.names, *schemas.READING.names
    )
    uncorrected = stale.join(
        decode(topic.read(spark), schemas.RECORD_POSITION), list(POSITION), "left_anti"
    )
    corrections = enrich(
        uncorrected, read_input_dimensions(spark, data_dir), lineage_schema.names
    )
    topic.publish(enriched_messages(corrections), f"repair-{uuid.uuid4().hex}")
    return decode(
        topic.read(spark), StructType([*lineage_schema, *schemas.ENRICHED_READING])
    )


def _find_stale_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    records = read_table(spark, data_dir, "enriched_messages")
    return find_stale_readings(
        decode(records, schemas.ENRICHED_READING, POSITION),
        read_input_dimensions(spark, data_dir),
    )


def _deployment_with_dimensions(
    spark: SparkSession, data_dir: str, folder: str | None
) -> Deployment:
    deployment = Deployment(spark, resolve_job_folder(spark, folder, "enrichment"))
    deployment.dimensions.load_all(data_dir)
    return deployment

"""Jobs that ingest uploaded images and maintain the name mapping and image catalog."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docketry.functions.names import stem
from docketry.operators import naming
from docketry.operators.relational import create_small_dataframe
from docketry.operators.validation import status_code
from docketry.plans import stages
from docketry.run import Run
from docketry.schemas import CATALOG, IMAGE_OBJECTS, NAME_MAPPINGS, UPLOAD_EVENTS
from docketry.settings import Settings
from docketry.storage import materialize

_ENTRIES_PER_FILE = 20_000


def receive_images(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Validate each upload, map its file name to a stable unique name, catalog the image and enqueue it for OCR.

    Returns the response to each upload event. Reruns preserve assigned names and do not create duplicate tasks.
    """
    ctx = Run(spark, data_dir, settings, reads=stages.INTAKE_INPUTS)
    stages.seed_image_store(ctx)
    named_uploads = stages.assign_upload_names(
        ctx, naming.judge_uploads(ctx.read_once(UPLOAD_EVENTS))
    )
    stages.store_uploads(ctx, named_uploads)
    return named_uploads.select(
        "event_id",
        "file_name",
        "extension",
        status_code(),
        F.expr("coalesce(reason, 'Ok') AS message"),
        F.expr("IF(is_new, NULL, mapped_name) AS known_name"),
        "mapped_name",
    )


def image_catalog(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Write the image listing as a catalog with each image's document stem, format and media type."""
    ctx = Run(spark, data_dir, settings, reads=[IMAGE_OBJECTS])
    return ctx.store_report(
        "image_catalog", naming.describe_images(ctx.read(IMAGE_OBJECTS))
    )


def upsert_image_catalog(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Upsert uploads into the stored catalog, keeping the latest image for each unique name.

    Returns the full catalog, with each image marked as inserted, replaced or kept.
    """
    ctx = Run(spark, data_dir, settings, reads=stages.INTAKE_INPUTS)
    stages.seed_image_store(ctx)
    valid_uploads = naming.judge_uploads(ctx.read_once(UPLOAD_EVENTS)).where(
        "reason IS NULL"
    )
    entries = naming.catalog_entries(
        stages.assign_upload_names(ctx, valid_uploads), "is_new", "input_name"
    )

    catalog = ctx.stored(CATALOG)
    existing = catalog.read()
    changes = materialize(naming.catalog_changes(entries, existing))
    catalog.upsert(changes)

    unchanged = existing.join(changes, "file_name", "left_anti").selectExpr(
        "*", "'kept' AS action", "false AS is_new"
    )
    return changes.unionByName(unchanged, allowMissingColumns=True).selectExpr(
        "is_new AS is_fresh",
        "IF(is_new, input_name, file_name) AS entry_name",
        "file_name",
        "action",
        "content_id",
        "size_bytes",
        "updated_ts",
    )


def repair_name_collisions(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Find uploads whose unique names share a stem, rename all but one per stem, and upsert the repaired mapping.

    Names with the same stem resolve to the same document ID, so their results would overwrite each other.
    """
    ctx = Run(spark, data_dir, settings, reads=[NAME_MAPPINGS, IMAGE_OBJECTS])
    mapping_table = stages.seed_mapping(ctx)
    mapping = mapping_table.read()

    collisions = materialize(naming.name_collisions(mapping))
    renamed = naming.fresh_names(
        collisions.where("renamed"),
        naming.names_in_use(mapping, ctx.read(IMAGE_OBJECTS)),
    )
    mapping_table.upsert(renamed.withColumn("is_new", F.lit(True)))
    return collisions.join(renamed, "input_name", "left").selectExpr(
        *collisions.columns, "coalesce(mapped_name, old_name) AS new_name"
    )


def overwritten_uploads(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Find file names reused for different images, where one ticket has overwritten another."""
    ctx = Run(spark, data_dir, settings, reads=[UPLOAD_EVENTS])
    return naming.reused_names(ctx.read_once(UPLOAD_EVENTS))


def duplicate_uploads(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Find images uploaded under multiple names. Each name creates a ticket, which would double-count the delivery."""
    ctx = Run(spark, data_dir, settings, reads=[UPLOAD_EVENTS])
    return naming.images_under_several_names(ctx.read(UPLOAD_EVENTS))


def export_name_mapping(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Write the name mapping to a new directory as JSON object files of bounded size, and return the directory path."""
    ctx = Run(spark, data_dir, settings, reads=[NAME_MAPPINGS])
    export_dir = str(ctx.output / f"name_mapping_exports/{uuid.uuid4().hex}")
    json_objects = naming.mapping_as_json(ctx.read(NAME_MAPPINGS), _ENTRIES_PER_FILE)
    json_objects.write.option("maxRecordsPerFile", 1).text(export_dir)
    return create_small_dataframe(spark, [(export_dir,)], "folder string")


def import_name_mapping(
    spark: SparkSession, data_dir: str, settings: Settings | None = None
) -> DataFrame:
    """Import a name mapping, usually JSON object files (input format ``json``), into the stored mapping table.

    Returns the stored mapping with each name's document ID. Existing entries are left unchanged.
    """
    ctx = Run(spark, data_dir, settings, reads=[NAME_MAPPINGS])
    return (
        stages.seed_mapping(ctx)
        .read()
        .select("input_name", "mapped_name", stem("mapped_name").alias("doc_id"))
    )

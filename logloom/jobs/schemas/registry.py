"""Jobs that query the schema catalogue and process registration requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions import schemas
from logloom.functions.expressions import first_matching_status
from logloom.functions.schema_texts import parse_schema_column
from logloom.operators import registration
from logloom.operators.catalogue import VERSION_COLUMNS, get_latest_versions
from logloom.plans import running
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import resolve_output_folder
from logloom.sinks.catalogue import Catalogue
from logloom.sinks.tables import BatchTable, SnapshotTable
from logloom.sources.tables import read_table


def register_schemas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalogue_dir: str | None = None
) -> DataFrame:
    """Merge registration requests into the catalogue: new schema texts create versions, identical ones share an id.

    Appends to ``created_versions`` and the merged ``schema_versions.parquet``. Rerunning the same requests on this
    output folder, or with it as ``catalogue_dir``, is idempotent and completes an interrupted run.
    Returns the outcome of each request.
    """
    return _register(
        spark, data_dir, output_dir, catalogue_dir, registration.accept_all
    )


def register_compatible_schemas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    catalogue_dir: str | None = None
) -> DataFrame:
    """Register, in request order, only the schemas that preserve every field of their subject's latest version.

    Each accepted request becomes the baseline for later ones. Writes the same tables as ``register_schemas``, plus
    ``outcomes``, which is also returned and shows which requests were rejected.
    """
    output = resolve_output_folder(spark, output_dir)
    outcomes = _register(
        spark, data_dir, str(output), catalogue_dir, registration.accept_compatible
    )
    return SnapshotTable(output / "outcomes").replace(outcomes.drop("schema_id"))


def _register(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    catalogue_dir: str | None,
    accept_requests: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    output = resolve_output_folder(spark, output_dir)
    requests = read_table(spark, data_dir, "schema_requests")
    catalogue = Catalogue(
        output, read_table(spark, catalogue_dir or data_dir, "schema_versions")
    )
    versions_table = BatchTable(output / "created_versions")
    existing_versions = catalogue.known
    versions_table.write(
        catalogue.run_no,
        registration.build_new_versions(
            accept_requests(requests, existing_versions), requests, existing_versions
        ),
    )
    created_versions = versions_table.read_batch(catalogue.run_no)
    catalogue.add(created_versions)
    return registration.outcomes(requests, existing_versions, created_versions)


def check_schema_compatibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each request independently against its subject's latest version, allowing only field additions."""
    latest_versions = get_latest_versions(
        read_table(spark, data_dir, "schema_versions"), "version_no", "field_list"
    ).select(
        "subject",
        F.col("version_no").alias("against_version"),
        F.col("field_list").alias("latest_fields"),
    )
    requests = read_table(spark, data_dir, "schema_requests").select(
        "request_id",
        F.when(~registration.is_invalid_request(), F.col("subject")).alias("subject"),
        "field_list",
    )
    change_kinds = F.col("changes.change_kind")
    verdict = first_matching_status(
        "incompatible",
        invalid=F.isnull("subject"),
        new_subject=F.isnull("against_version"),
        compatible=schemas.is_add_only(F.col("changes")),
    )
    return (
        lookup_join(
            requests, latest_versions, ["subject"], "left", spread_by="request_id"
        )
        .withColumn(
            "changes",
            schemas.field_changes(F.col("latest_fields"), F.col("field_list")),
        )
        .select(
            "request_id",
            verdict.alias("verdict"),
            "against_version",
            *(
                (
                    F.array_size(change_kinds)
                    - F.array_size(F.array_remove(change_kinds, kind))
                ).alias(kind)
                for kind in ("added", "removed", "changed")
            ),
        )
    )


def extract_schema_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the record name and fields from each request's schema text, and compare them with the submitted values.

    Compatibility checks use field lists, so a list that does not match its schema text could hide a breaking
    change. The status is 'unreadable', 'differs' or 'matches'; fields are formatted as number:name:type.
    """
    return _compare_with_claimed_fields(read_table(spark, data_dir, "schema_requests"))


def check_uploaded_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate hand-written schema texts against their format's grammar and their submitted field lists.

    Schemas may contain comments, options, enums, services, maps and unions, nested to any depth. Returns the same
    report as ``extract_schema_fields``, for the ``schema_uploads`` table.
    """
    return _compare_with_claimed_fields(read_table(spark, data_dir, "schema_uploads"))


def _compare_with_claimed_fields(requests: DataFrame) -> DataFrame:
    parsed_fields = F.col("declared.field_list")
    status = first_matching_status(
        "matches",
        unreadable=F.isnull(parsed_fields),
        differs=F.col("declared") != F.struct("record_name", "field_list"),
    )
    formatted_fields = F.transform(parsed_fields, schemas.field_text)
    return requests.withColumn(
        "declared", parse_schema_column(F.col("schema_format"), F.col("schema_text"))
    ).select(
        "request_id",
        status.alias("status"),
        "declared.record_name",
        F.array_join(formatted_fields, " ").alias("fields"),
    )


def latest_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each subject's latest schema, with the package and message name that generated code would use."""
    record_name = F.col("record_name")
    return get_latest_versions(
        read_table(spark, data_dir, "schema_versions"), *VERSION_COLUMNS
    ).select(
        "subject",
        "versions",
        "version_no",
        "schema_id",
        "schema_format",
        "schema_text",
        F.size("field_list").alias("field_count"),
        schemas.package_name(record_name).alias("package_name"),
        schemas.message_name(record_name).alias("message_name"),
    )


def schema_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields that each version added, removed or changed, and whether the version was add-only."""
    version_pairs = running.with_running_aggregates(
        read_table(spark, data_dir, "schema_versions").select(
            "subject", "version_no", "field_list"
        ),
        ["subject"],
        ["version_no"],
        previous=running.nearest(F.struct("version_no", "field_list"), inclusive=False),
    )
    return (
        version_pairs.withColumn(
            "changes",
            schemas.field_changes(F.col("previous.field_list"), F.col("field_list")),
        )
        .withColumn("version_compatible", schemas.is_add_only(F.col("changes")))
        .withColumn("change", F.explode("changes"))
        .selectExpr(
            "subject",
            "version_no",
            "change.field_no",
            "previous.version_no AS previous_version",
            "change.change_kind",
            "change.old.field_name AS old_name",
            "change.old.field_type AS old_type",
            "change.new.field_name AS new_name",
            "change.new.field_type AS new_type",
            "version_compatible",
        )
    )

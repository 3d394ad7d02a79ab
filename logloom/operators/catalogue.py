"""Lookups in the schema catalogue, which has one row per subject and version."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

VERSION_COLUMNS = (
    "version_no",
    "schema_id",
    "schema_format",
    "record_name",
    "schema_text",
    "field_list",
)


def get_latest_versions(catalogue: DataFrame, *columns: str) -> DataFrame:
    """Return one row per subject with its ``versions`` count and the given columns of its latest version."""
    return (
        catalogue.groupBy("subject")
        .agg(
            F.count("*").alias("versions"),
            F.max_by(F.struct(*columns), "version_no").alias("latest"),
        )
        .select("subject", "versions", "latest.*")
    )


def get_schemas_by_id(catalogue: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns per schema_id, deduplicating shared ids by keeping the lowest (subject, version)."""
    return (
        catalogue.groupBy("schema_id")
        .agg(
            F.min_by(F.struct(*columns), F.struct("subject", "version_no")).alias(
                "first"
            )
        )
        .select("schema_id", "first.*")
    )


def get_subject_schemas(catalogue: DataFrame, subject: str, *columns: str) -> DataFrame:
    """Return one row per schema_id in a subject, with the given columns of the lowest version that uses the id."""
    return get_schemas_by_id(catalogue.where(F.col("subject") == subject), *columns)


def find_version(
    catalogue: DataFrame, subject: str, version_no: int | None = None
) -> Row | None:
    """Return the given version of a subject (the latest by default), or None if it does not exist."""
    versions = catalogue.where(F.col("subject") == subject)
    if version_no is not None:
        versions = versions.where(F.col("version_no") == version_no)
    return versions.drop("schema_text").orderBy(F.desc("version_no")).first()


def with_schema_id(df: DataFrame, version: Row | None) -> DataFrame:
    """Add the version's schema_id. Return no rows if ``version`` is None, since framing requires a schema."""
    df = df.withColumn("schema_id", F.lit(version and version.schema_id).cast("bigint"))
    return df.where(F.isnotnull("schema_id"))

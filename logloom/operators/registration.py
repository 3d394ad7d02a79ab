"""Parallel schema registration with the same result as processing the requests sequentially.

Schema texts can be long, so they are compared by SHA-256 digest and joined back only for new versions.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.expressions import first_matching_status, is_missing
from logloom.functions.schemas import keeps_all_fields
from logloom.operators.catalogue import VERSION_COLUMNS, get_latest_versions
from logloom.plans import running
from logloom.plans.lookup import lookup_join
from logloom.plans.workspace import stage_if_large, stage

# The order in which requests take effect.
REQUEST_ORDER = ("requested_ts", "request_id")

_SUBJECT_DIGEST_KEY = ["subject", "digest"]


def is_invalid_request() -> Column:
    return is_missing("subject") | is_missing("schema_text") | F.isnull("field_list")


def accept_all(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the earliest request for each schema that is new to its subject, without checking compatibility."""
    return _get_earliest_requests(
        _get_proposals(requests, catalogue), *_SUBJECT_DIGEST_KEY
    )


def accept_compatible(
    requests: DataFrame, catalogue: DataFrame, turns_per_pass: int = 1_000
) -> DataFrame:
    """Return the requests that create a version when compatibility is enforced.

    A new version must keep all fields of the subject's latest version (the baseline, in column ``standard``).
    The baseline only grows, so a rejected field set stays rejected and an accepted one cannot change it again.
    Sequential evaluation is therefore needed only for the first proposal of each field set, and for schema texts
    proposed with several field sets, since any of those may register the text. All other proposals are
    checked in parallel against the baseline in effect at their position in the request order.
    """
    baselines = get_latest_versions(catalogue, "field_list").select(
        "subject", F.col("field_list").alias("standard")
    )
    proposals = stage(
        _get_earliest_requests(
            lookup_join(
                _get_proposals(requests, catalogue),
                baselines,
                ["subject"],
                "left",
                spread_by="request_id",
            )
            .withColumn("fields", F.array_sort(F.array_distinct("field_list")))
            .where(_is_compatible_with_baseline()),
            *_SUBJECT_DIGEST_KEY,
            "fields",
        )
    )
    conflicts = (
        proposals.groupBy(*_SUBJECT_DIGEST_KEY).count().where("count > 1").drop("count")
    )
    candidates = lookup_join(
        proposals, conflicts, _SUBJECT_DIGEST_KEY, "left_semi", spread_by="request_id"
    ).unionByName(
        lookup_join(
            proposals,
            conflicts,
            _SUBJECT_DIGEST_KEY,
            "left_anti",
            spread_by="request_id",
        )
        .groupBy("subject", "fields")
        .agg(F.min(F.struct(*REQUEST_ORDER, "digest")).alias("first"))
        .select("subject", "fields", "first.*")
    )
    accepted_candidates = _accept_proposals_in_order(candidates, turns_per_pass).select(
        *_SUBJECT_DIGEST_KEY, F.col("request_id").alias("claimed_by")
    )
    is_accepted = F.col("claimed_by") == F.col("request_id")
    with_baseline = running.with_running_aggregates(
        lookup_join(
            proposals,
            accepted_candidates,
            _SUBJECT_DIGEST_KEY,
            "left",
            spread_by="request_id",
        ),
        ["subject"],
        REQUEST_ORDER,
        standard=running.nearest(F.when(is_accepted, F.col("fields"))),
    )
    return with_baseline.where(
        F.coalesce(is_accepted, _is_compatible_with_baseline())
    ).select(*_SUBJECT_DIGEST_KEY, *REQUEST_ORDER)


def build_new_versions(
    accepted: DataFrame, requests: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Build catalogue rows for the accepted requests, including their ``REQUEST_ORDER`` columns.

    A schema already registered under any subject reuses its lowest id; new schemas get the next ids in request order.
    """
    accepted = stage_if_large(accepted)
    existing_ids = (
        _with_digest(catalogue)
        .groupBy("digest")
        .agg(F.min("schema_id").alias("schema_id"))
    )
    max_id = catalogue.agg(F.coalesce(F.max("schema_id"), F.lit(0))).scalar()
    new_schemas = _get_earliest_requests(accepted, "digest").join(
        existing_ids, "digest", "left_anti"
    )
    new_ids = running.number(new_schemas, [], REQUEST_ORDER, "text_no", start=1).select(
        "digest", (max_id + F.col("text_no")).alias("schema_id")
    )
    max_versions = catalogue.groupBy("subject").agg(F.max("version_no").alias("used"))
    numbered = running.number(
        accepted, ["subject"], REQUEST_ORDER, "version_no", start=1, used=max_versions
    )
    return (
        lookup_join(
            numbered,
            existing_ids.unionByName(new_ids),
            ["digest"],
            spread_by="request_id",
        )
        .withColumn("version_no", F.col("version_no").cast("int"))
        .join(requests.drop("subject", "requested_ts"), "request_id")
        .select("subject", *VERSION_COLUMNS, *REQUEST_ORDER)
    )


def outcomes(
    requests: DataFrame, catalogue: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return each request's outcome (invalid, created, existing or rejected) and the matching schema version."""
    versions = (
        _with_digest(catalogue.unionByName(new_versions, allowMissingColumns=True))
        .withColumn(
            "creator", F.when(F.isnotnull("request_id"), F.struct(*REQUEST_ORDER))
        )
        .groupBy(*_SUBJECT_DIGEST_KEY)
        .agg(F.min(F.struct("version_no", "schema_id", "creator")).alias("version"))
    )
    creator_order = F.col("version.creator")
    request_order = F.struct(*REQUEST_ORDER)
    outcome = first_matching_status(
        "existing",
        invalid=F.col("is_invalid"),
        rejected=F.isnull("version") | (request_order < creator_order),
        created=request_order == creator_order,
    )
    version = F.when(F.col("outcome").isin("existing", "created"), F.col("version"))
    flagged_requests = _with_digest(requests).select(
        *_SUBJECT_DIGEST_KEY, *REQUEST_ORDER, is_invalid_request().alias("is_invalid")
    )
    return (
        lookup_join(
            flagged_requests,
            versions,
            _SUBJECT_DIGEST_KEY,
            "left",
            spread_by="request_id",
        )
        .withColumn("outcome", outcome)
        .withColumn("version", version)
        .select(
            "request_id",
            "subject",
            "outcome",
            "version.version_no",
            "version.schema_id",
        )
    )


def _with_digest(df: DataFrame) -> DataFrame:
    return df.withColumn("digest", F.sha2("schema_text", 256))


def _get_proposals(requests: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return the valid requests whose schema is not yet registered under their subject."""
    valid_requests = _with_digest(requests.where(~is_invalid_request())).select(
        *_SUBJECT_DIGEST_KEY, "field_list", *REQUEST_ORDER
    )
    registered = _with_digest(catalogue).select(*_SUBJECT_DIGEST_KEY)
    return lookup_join(
        valid_requests,
        registered,
        _SUBJECT_DIGEST_KEY,
        "left_anti",
        spread_by="request_id",
    )


def _get_earliest_requests(proposals: DataFrame, *keys: str) -> DataFrame:
    return (
        proposals.groupBy(*keys)
        .agg(F.min(F.struct(*REQUEST_ORDER)).alias("turn"))
        .select(*keys, "turn.*")
    )


def _is_compatible_with_baseline() -> Column:
    return F.isnull("standard") | keeps_all_fields(F.col("standard"), F.col("fields"))


def _accept_proposals_in_order(pending: DataFrame, turns_per_pass: int) -> DataFrame:
    """Evaluate proposals in request order and return the accepted ones.

    All of ``pending`` must be compatible with their subject's initial baseline. Each pass aggregates at most
    ``turns_per_pass`` proposals per subject, which bounds task memory. The rest are filtered in parallel
    against the new baseline, and those still compatible go to the next pass.
    """
    accepted = []
    while True:
        batch = running.number(pending, ["subject"], REQUEST_ORDER, "turn_no").where(
            F.col("turn_no") < turns_per_pass
        )
        batch_result = stage(
            batch.groupBy("subject")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct(*REQUEST_ORDER, "digest", "fields"))
                ).alias("queue")
            )
            .select(
                "subject",
                (F.size("queue") == turns_per_pass).alias("may_have_more"),
                F.aggregate(
                    "queue", F.slice("queue", 1, 1), _accept_if_compatible
                ).alias("accepted"),
            )
        )
        accepted.append(batch_result.select("subject", F.inline("accepted")))
        unfinished_subjects = batch_result.where("may_have_more").select(
            "subject",
            F.element_at("accepted", -1)["fields"].alias("standard"),
            F.col("accepted.digest").alias("claimed"),
        )
        if unfinished_subjects.isEmpty():
            return reduce(DataFrame.unionByName, accepted)
        pending = stage(
            lookup_join(
                pending, unfinished_subjects, ["subject"], spread_by="request_id"
            )
            .where(
                _is_compatible_with_baseline()
                & ~F.array_contains("claimed", F.col("digest"))
            )
            .drop("standard", "claimed")
        )


def _accept_if_compatible(accepted: Column, proposal: Column) -> Column:
    is_new = ~F.array_contains(accepted["digest"], proposal["digest"])
    is_compatible = keeps_all_fields(
        F.element_at(accepted, -1)["fields"], proposal["fields"]
    )
    return F.when(
        is_new & is_compatible, F.concat(accepted, F.array(proposal))
    ).otherwise(accepted)

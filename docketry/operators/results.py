"""Build, amend and validate document results.

A result is a JSON object that lists its ``extractedFields`` and stores one reply under each field name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docketry.extractors import Extractors
from docketry.functions.json_edits import (
    to_json_value,
    parse_members,
    upsert_members,
    upsert_at_path,
)
from docketry.functions.json_values import as_list, as_object, as_string, to_json_text
from docketry.functions.names import stem
from docketry.functions.replies import (
    DECIMAL_PLACE_CHECK,
    EXTREME_VALUE_CHECK,
    NAME_ERROR,
    failed_checks,
    parse_reply_columns,
    build_reply_struct,
    validate_reply,
    weight_check_columns,
)
from docketry.functions.text import is_plain_number, format_probability
from docketry.operators.json_objects import with_json_members
from docketry.operators.relational import evaluate_once, get_latest_records, sql_literal
from docketry.operators.validation import RESULT_SPEC
from docketry.operators.weights import PassBand, is_finite
from docketry.schemas import AS_OF_COLUMNS, RESULT_FIELD, RESULT_FILES
from docketry.settings import TOTAL_WEIGHT, Settings

# Top-level result keys that are not extracted fields.
FIELD_LIST_KEY = "extractedFields"
IMAGE_URL_KEY = "image_url"

VERSION_ORDER = ("written_ts", "event_id")

# User-facing error messages for absent or ambiguous fields.
_ABSENT_MESSAGE = (
    "No extracted field name with sufficiently high likelihood. Threshold: {}. Actual: "
)
_AMBIGUOUS_MESSAGE = "Maximum a posteriori field name does not meet likelihood threshold. Threshold: {}. Actual: "


def resolve_fields(
    matches: DataFrame, extractors: Extractors, settings: Settings
) -> DataFrame:
    """Add each request's reply columns and ``entry_json``: the extractor's reply if matched, otherwise an error."""
    thresholds = settings.thresholds
    absent_error = F.concat(
        F.lit(_ABSENT_MESSAGE.format(thresholds.likelihood)),
        format_probability(F.col("likelihood")),
    )
    ambiguous_error = F.concat(
        F.lit(_AMBIGUOUS_MESSAGE.format(thresholds.posterior)),
        format_probability(F.col("posterior")),
    )
    outcome = F.col("outcome")
    match_error = F.when(outcome == "absent", absent_error).when(
        outcome == "ambiguous", ambiguous_error
    )
    replies = extractors.reply(
        matches.drop("best"), settings.timeout_seconds
    ).withColumns(
        {
            "error_type": F.when(outcome == "matched", F.col("error_type")).otherwise(
                NAME_ERROR
            ),
            "error_description": F.coalesce(match_error, "error_description"),
            **weight_check_columns(),
        }
    )
    return replies.withColumn("entry_json", to_json_text(build_reply_struct()))


def version_columns(timestamp_col: str, id_col: str) -> dict[str, Column]:
    """Return the as-of columns that version a document's stored row by a message's timestamp and ID."""
    return dict(zip(AS_OF_COLUMNS, (F.col(timestamp_col), F.col(id_col)), strict=True))


def result_file_columns(bucket: str) -> dict[str, Column]:
    return {
        "bucket_name": F.lit(bucket),
        "file_name": F.concat("doc_id", F.lit(".json")),
    }


def assemble_results(resolved: DataFrame, bucket: str) -> DataFrame:
    """Build one result per task, as JSON text and as typed ``fields``, both in request order.

    A result has as many entries as its task's ``field_map``. It is versioned by the task's ID and timestamp, so the
    ticket load can consume it like any other result file. A result that includes external call outcomes lists those
    fields in ``called`` and sets ``is_amended``.
    """
    member = F.when(
        F.col("field") != FIELD_LIST_KEY,
        F.concat(to_json_value(F.col("field")), F.lit(":"), "entry_json"),
    )
    is_external = F.isnotnull("topic") if "topic" in resolved.columns else F.lit(False)
    call_entry = F.when(
        is_external & F.isnotnull(member),
        F.expr("(field AS name, entry_json AS value)"),
    )
    part = F.struct(
        "field_pos",
        F.struct(*RESULT_FIELD).alias("typed"),
        member.alias("member"),
        call_entry.alias("call"),
    )
    parts = F.sort_array(F.collect_list(part))
    by_task = resolved.groupBy(
        "doc_id",
        F.col("task_id").alias("event_id"),
        F.col("enqueued_ts").alias("written_ts"),
    )
    members = F.concat_ws(
        ",",
        F.concat(F.lit(f'"{FIELD_LIST_KEY}":'), F.to_json("parts.typed.field")),
        "parts.member",
    )
    content_cols = {
        "file_text": F.concat(F.lit("{"), members, F.lit("}")),
        "fields": F.col("parts.typed"),
    }
    assembled = by_task.agg(parts.alias("parts")).withColumns(
        content_cols | result_file_columns(bucket) | version_columns(*VERSION_ORDER)
    )
    call_exprs = (
        "array_compact(parts.call) AS called",
        "IF(size(called) > 0, true, NULL) AS is_amended",
    )
    return assembled.selectExpr("* EXCEPT (parts)", *call_exprs)


def get_changed_results(assembled: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the results that are new or changed relative to ``stored``, versioned as newer files for the ticket load.

    A newer task overwrites the whole result, as does the same task if it now produces different text. Amendments from
    a backfill, recheck or reply are the exception: the same task then updates only the fields resolved by its own calls.
    """
    version_cmp = "(as_of_ts, as_of_id) {} (old.as_of_ts, old.as_of_id)"
    old_entries = f"transform({parse_members('old.file_text')}, entry -> (entry.name AS name, entry.value AS value))"
    has_new_entry = f"is_amended AND size(array_except(called, {old_entries})) > 0"
    has_changed = f"IF(old.is_amended, {has_new_entry}, file_text != old.file_text)"
    joined = assembled.join(
        stored.select("doc_id", F.struct("*").alias("old")), "doc_id", "left"
    )
    changed = joined.where(
        f"old IS NULL OR {version_cmp.format('>')} OR {version_cmp.format('=')} AND {has_changed}"
    )

    replacements = "filter(fields, new -> new.field = kept.field AND array_contains(called.name, new.field))"
    patch_exprs = {
        "file_text": upsert_members("old.file_text", "map_from_entries(called)"),
        "fields": f"transform(old.fields, kept -> nvl(get({replacements}, 0), kept))",
    }
    needs_patch = f"{version_cmp.format('=')} AND old.is_amended"
    changed = changed.withColumns(
        {
            name: F.expr(f"IF({needs_patch}, {expr}, {name})")
            for name, expr in patch_exprs.items()
        }
    )
    needs_version_bump = F.expr(
        "(written_ts, event_id) <= (old.written_ts, old.event_id)"
    )
    return _update_where(changed, needs_version_bump, next_version("old.written_ts"))


def _update_where(
    df: DataFrame, condition: Column, updates: dict[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )


def next_version(previous_ts: Column | str = "written_ts") -> dict[str, Column]:
    """Return a new event ID and timestamp for an amended ``file_text``, so the ticket load treats it as a newer file."""
    written_ts = F.greatest(
        "written_ts", F.timestamp_micros(F.unix_micros(previous_ts) + 1)
    )
    return {
        "event_id": F.xxhash64("doc_id", "file_text", written_ts),
        "written_ts": written_ts,
    }


def with_added_field(
    stored: DataFrame, new_fields: DataFrame, field: str, bucket: str
) -> DataFrame:
    """Merge the resolved rows in ``new_fields`` into the ``stored`` results, flagging updated rows with ``has_gained``.

    A document without a result gets one timestamped at the epoch, so that any task's result supersedes it.
    """
    field_struct = F.struct(*RESULT_FIELD)
    joined = stored.join(
        new_fields.select("doc_id", "entry_json", F.array(field_struct).alias("more")),
        "doc_id",
        "full",
    )
    epoch = F.timestamp_seconds(F.lit(0))
    defaults = {
        "file_text": F.lit("{}"),
        "written_ts": epoch,
        "as_of_ts": epoch,
        **result_file_columns(bucket),
    }
    joined = joined.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )
    fields = F.coalesce(F.concat("fields", "more"), "fields", "more")
    has_new_field = F.isnotnull("more")
    member_updates = {field: "entry_json"} | {FIELD_LIST_KEY: "to_json(fields.field)"}
    entries = ", ".join(
        f"{sql_literal(name)}, {expr}" for name, expr in member_updates.items()
    )
    updates = {
        "file_text": F.expr(upsert_members("file_text", f"map({entries})")),
        "is_amended": F.lit(True),
    }
    amended = _update_where(
        joined.withColumns({"fields": fields, "has_gained": has_new_field}),
        has_new_field,
        updates,
    )
    return _update_where(amended, has_new_field, next_version()).drop(
        "entry_json", "more"
    )


def validate_result_files(events: DataFrame) -> DataFrame:
    """Add ``doc_id``, the parsed ``members`` and, for invalid events, the rejection ``reason``."""
    parse_error = F.when(F.isnull("members"), "File is not one well-formed JSON object")
    return with_json_members(events, "file_text").withColumns(
        {
            "doc_id": stem("file_name"),
            "reason": F.coalesce(RESULT_SPEC.first_complaint(), parse_error),
        }
    )


def get_readable_results(events: DataFrame) -> DataFrame:
    return (
        validate_result_files(events)
        .where("reason IS NULL")
        .drop("reason", "file_text")
    )


def get_latest_results(events: DataFrame) -> DataFrame:
    """Return the latest readable result for each document."""
    return get_latest_records(get_readable_results(events), ["doc_id"], VERSION_ORDER)


def _listed_fields() -> Column:
    names = F.transform(as_list(F.col("members")[FIELD_LIST_KEY]), as_string)
    return F.array_distinct(F.array_compact(names))


def _with_entry_columns(results: DataFrame, entry: Column) -> DataFrame:
    replies = results.withColumn("entry", evaluate_once(as_object(entry))).withColumns(
        parse_reply_columns(F.col("entry"))
    )
    n_checks = F.zeroifnull(F.array_size(F.map_keys("checks")))
    return replies.withColumns({"n_checks": n_checks, "failed": failed_checks()})


def explode_result_fields(results: DataFrame) -> DataFrame:
    """Return one row per listed ``field``, with its reply columns, ``n_checks`` and the ``failed`` check names."""
    return _with_entry_columns(
        results.withColumn("field", F.explode(_listed_fields())),
        F.expr("members[field]"),
    )


def read_versions(events: DataFrame) -> DataFrame:
    """Parse each event once into rows like those of ``explode_result_fields``, or one row with a null ``field``.

    Only events with a rejection ``reason`` retain their raw text, for the quarantine.
    """
    validated = validate_result_files(events).withColumn(
        "file_text", F.expr("IF(reason IS NULL, NULL, file_text)")
    )
    exploded = validated.withColumn(
        "field", F.explode_outer(F.when(F.isnull("reason"), _listed_fields()))
    )
    entries = _with_entry_columns(exploded, F.expr("members[field]")).withColumn(
        "failed_checks", F.array_join("failed", ",")
    )
    reply_cols = (
        "success",
        "value",
        "error_type",
        "error_description",
        "n_checks",
        "failed_checks",
    )
    return entries.select(
        *RESULT_FILES.columns, "reason", "doc_id", "field", *reply_cols
    )


def with_total_weight(results: DataFrame) -> DataFrame:
    """Add the ``explode_result_fields`` columns for the total weight field, plus ``trusted_weight``.

    A weight is trusted if it is a plain number with at least one check and no failed checks. Otherwise it is null.
    """
    entry = F.when(
        F.array_contains(_listed_fields(), TOTAL_WEIGHT), F.col("members")[TOTAL_WEIGHT]
    )
    weight = F.when(is_plain_number("value"), F.col("value").try_cast("double"))
    is_trusted = F.expr("success AND n_checks > 0 AND size(failed) = 0") & is_finite(
        weight
    )
    return _with_entry_columns(results, entry).withColumn(
        "trusted_weight", F.when(is_trusted, weight)
    )


def get_numeric_weights(results: DataFrame) -> DataFrame:
    """Apply ``with_total_weight`` and keep results whose weight was extracted as a plain number, ignoring checks."""
    return with_total_weight(results).where(F.col("success") & is_plain_number("value"))


def recheck_weights(results: DataFrame, band: PassBand) -> DataFrame:
    """Rerun the extreme value check on successfully extracted total weights, amending results where it ``changed``."""
    new_check = band.admits(F.col("value").try_cast("double"))
    checked = (
        get_numeric_weights(results)
        .withColumns(
            {"old_check": F.col("checks")[EXTREME_VALUE_CHECK], "new_check": new_check}
        )
        .withColumn("changed", F.expr("old_check IS DISTINCT FROM new_check"))
    )

    def build_field_struct(field: Column) -> Column:
        reply = parse_reply_columns(as_object(F.col("members")[field]))
        check_result = F.when(field == TOTAL_WEIGHT, F.col("new_check")).otherwise(
            reply["checks"][EXTREME_VALUE_CHECK]
        )
        checks = {
            "extreme_value_check": check_result,
            "decimal_place_check": reply["checks"][DECIMAL_PLACE_CHECK],
        }
        values = {"field": field, **reply, **checks}
        return F.struct(*(values[name].alias(name) for name in RESULT_FIELD))

    upsert_sql = upsert_at_path(
        "file_text", (TOTAL_WEIGHT, "checks", EXTREME_VALUE_CHECK), "string(new_check)"
    )
    file_text = F.when(F.col("changed"), F.expr(upsert_sql))
    fields = F.when(F.col("changed"), F.transform(_listed_fields(), build_field_struct))
    amended = checked.withColumns(
        {"file_text": file_text, "fields": fields, "is_amended": F.lit(True)}
    )
    return amended.withColumns(next_version())


def audit_results(events: DataFrame) -> DataFrame:
    """Validate each file's structure, adding a ``verdict`` and counts of its listed, invalid and unlisted fields."""
    members = F.col("members")
    names = F.transform(as_list(members[FIELD_LIST_KEY]), as_string)
    listed = F.when(F.forall("names", F.isnotnull), F.array_distinct("names"))
    entries = F.transform("listed", lambda name: as_object(members[name]))
    unlisted = F.array_except(
        F.map_keys(members), F.concat("listed", F.lit([FIELD_LIST_KEY, IMAGE_URL_KEY]))
    )
    counts = F.struct(
        F.array_size("listed").alias("n_fields"),
        F.array_size(
            F.filter(entries, lambda entry: validate_reply(entry) != "ok")
        ).alias("n_bad"),
        F.array_size(unlisted).alias("n_unlisted"),
    )
    verdict_sql = """
        CASE WHEN members IS NULL THEN 'not an object'
             WHEN listed IS NULL THEN 'no field list'
             WHEN counts.n_bad > 0 THEN 'bad entry'
             WHEN counts.n_unlisted > 0 THEN 'unlisted entry'
             ELSE 'ok'
        END AS verdict"""
    parsed = (
        with_json_members(events, "file_text")
        .withColumn("names", names)
        .withColumn("listed", listed)
    )
    return parsed.withColumn("counts", evaluate_once(counts)).selectExpr(
        *events.columns, verdict_sql, "counts.*"
    )


def get_fields_to_review(fields: DataFrame) -> DataFrame:
    """Return the ``explode_result_fields`` rows that need manual review, with the ``reason``."""
    reason_sql = """
        CASE WHEN NOT success THEN 'failed'
             WHEN success IS NULL OR value IS NULL THEN 'broken'
             WHEN size(failed) > 0 THEN 'flagged'
        END AS reason"""
    columns = (
        "doc_id",
        "field",
        reason_sql,
        "error_type",
        "value",
        "array_join(failed, ',') AS failed_checks",
    )
    return fields.selectExpr(*columns).where("reason IS NOT NULL")

"""The reply schema shared by all extractors.

As JSON a reply is ``{"success", "error": {"type", "description"}, "value", "checks": {name: boolean}}``: a success
has a value and checks, a failure has an error, and the other members are null. In a DataFrame it is flattened into
``REPLY_COLUMNS``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docketry.functions.json_values import (
    as_boolean,
    as_object,
    as_string,
    is_json_null,
)

REPLY_COLUMNS = ("success", "error_type", "error_description", "value", "checks")

# Error types and the weight extractor's check names, as they appear in result files.
NAME_ERROR = "field name"
VALUE_ERROR = "field value"
TIMEOUT_ERROR = "timeout"
STILL_WAITING = "waiting"
EXTREME_VALUE_CHECK = "extremeValueCheck"
DECIMAL_PLACE_CHECK = "decimalPlaceCheck"


def timeout_description(timeout_seconds: float) -> Column:
    """Build the user-facing timeout message for the row's ``extractor``."""
    prefix = (
        "Field value match function did not terminate within specified timeout. "
        f"Timeout: {float(timeout_seconds)}. Function Name: "
    )
    return F.concat_ws("", F.lit(prefix), "extractor")


def build_reply_struct() -> Column:
    """Nest the reply columns in a struct that matches the JSON schema."""
    error = F.expr("""IF(error_type IS NULL AND error_description IS NULL, NULL,
              named_struct('type', error_type, 'description', error_description))""")
    return F.struct("success", error.alias("error"), "value", "checks")


def parse_reply_columns(members: Column) -> dict[str, Column]:
    """Parse a JSON object into reply columns. Missing or mistyped fields are null; non-boolean checks are dropped."""
    error = as_object(members["error"])
    checks = F.transform_values(
        as_object(members["checks"]), lambda _, result: as_boolean(result)
    )
    return {
        "success": as_boolean(members["success"]),
        "error_type": as_string(error["type"]),
        "error_description": as_string(error["description"]),
        "value": as_string(members["value"]),
        "checks": F.map_filter(checks, lambda _, passed: F.isnotnull(passed)),
    }


def weight_check_columns() -> dict[str, Column]:
    """Return the weight extractor's two checks as separate columns."""
    checks = F.col("checks")
    return {
        "extreme_value_check": checks[EXTREME_VALUE_CHECK],
        "decimal_place_check": checks[DECIMAL_PLACE_CHECK],
    }


def failed_checks() -> Column:
    """Return the sorted names of the failed checks."""
    return F.expr(
        "coalesce(sort_array(map_keys(map_filter(checks, (name, passed) -> NOT passed))), array())"
    )


def validate_reply(members: Column) -> Column:
    """Validate against the reply schema, returning ``ok``, the first invalid member's name or ``not an object``."""
    success = as_boolean(members["success"])
    error = as_object(members["error"])
    check_results = F.map_values(as_object(members["checks"]))

    has_value = F.isnotnull(as_string(members["value"]))
    has_checks = F.coalesce(
        F.forall(check_results, lambda result: F.isnotnull(as_boolean(result))),
        F.lit(False),
    )
    has_error = F.isnotnull(as_string(error["type"])) & F.isnotnull(
        as_string(error["description"])
    )
    return (
        F.when(F.isnull(members), "not an object")
        .when(F.isnull(success), "success")
        .when(
            ~F.when(success, has_value).otherwise(is_json_null(members["value"])),
            "value",
        )
        .when(
            ~F.when(success, has_checks).otherwise(is_json_null(members["checks"])),
            "checks",
        )
        .when(
            ~F.when(success, is_json_null(members["error"])).otherwise(has_error),
            "error",
        )
        .otherwise("ok")
    )

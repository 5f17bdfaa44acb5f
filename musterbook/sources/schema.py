"""Names and schemas of the three HR objects."""

import json
from importlib import resources

from pyspark.sql.types import LongType, StringType, StructField, StructType

DEPARTMENTS = "departments"
JOBS = "jobs"
HIRES = "hired_employees"
OBJECTS = (DEPARTMENTS, JOBS, HIRES)

LANDING_SCHEMA_NAME = "sdz"

# Types and modes supported in schema files.
_TYPES = {"INTEGER": LongType(), "STRING": StringType()}
_NULLABLE = {"REQUIRED": False, "NULLABLE": True}


def parse_schema(schema_json: str) -> StructType:
    """Parse a JSON list of ``{"name", "type", "mode"}``; a REQUIRED field is not nullable."""
    fields = []
    for field in json.loads(schema_json):
        name = field["name"]
        type_name = field["type"]
        mode = field.get("mode", "NULLABLE")
        if type_name not in _TYPES or mode not in _NULLABLE:
            raise ValueError(
                f"column {name!r} has an unsupported type or mode: {type_name} {mode}"
            )
        fields.append(StructField(name, _TYPES[type_name], _NULLABLE[mode]))
    return StructType(fields)


def object_schema(object_name: str) -> StructType:
    """Load an object's schema from its JSON file."""
    file = (
        resources.files(__package__)
        / "schemas"
        / f"{_validate_object_name(object_name)}.json"
    )
    return parse_schema(file.read_text(encoding="utf-8"))


def landing_table_name(object_name: str) -> str:
    """The full name of an object's landing table, such as ``sdz.sdz_hr_jobs``."""
    return f"{LANDING_SCHEMA_NAME}.sdz_hr_{_validate_object_name(object_name)}"


def resolve_objects(object_name: str | None) -> tuple[str, ...]:
    """Return the validated object name as a tuple, or all three names if none is given."""
    return OBJECTS if object_name is None else (_validate_object_name(object_name),)


def _validate_object_name(object_name: str) -> str:
    if object_name not in OBJECTS:
        raise ValueError(
            f"unknown object {object_name!r}; choose from {', '.join(OBJECTS)}"
        )
    return object_name


HIRE_COLUMNS = tuple(object_schema(HIRES).names)

"""Strict parsing of JSON documents that contain one array of records."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, concat, from_json, get, lit, size, transform

from revtide.functions.text import ColumnOrName, as_column

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


@dataclass(frozen=True)
class DocumentSchema:
    """Schema of a JSON object with top-level ``fields`` and, under ``array``, records with ``record_fields``."""

    fields: str
    array: str
    record_fields: str

    def parse(self, text: ColumnOrName) -> Column:
        """Parse the document into a struct, or return null unless ``text`` is exactly one well-formed JSON object."""
        return _parse_json_object(
            text, f"{self.fields}, {self.array} array<struct<{self.record_fields}>>"
        )

    def records(self, text: ColumnOrName, parsed: ColumnOrName) -> Column:
        """Extract a document's records, given its text and the result of ``parse``; null if the array is missing.

        Spark discards the whole array if any element isn't an object. Only those documents are reparsed,
        element by element, so that an invalid element does not affect the others.
        """
        elements = _parse_json_object(text, f"{self.array} array<string>")[self.array]
        fallback_records = transform(
            elements,
            lambda element: from_json(element, self.record_fields, STRICT_JSON_OPTIONS),
        )
        return coalesce(as_column(parsed)[self.array], fallback_records)


def _parse_json_object(text: ColumnOrName, fields: str) -> Column:
    """Parse ``text`` as the only array element of a wrapper document, so that all of it must be well-formed.

    On its own, ``from_json`` ignores anything after the first value and returns the same nulls for ``{}`` as for
    malformed input. It also tolerates a syntax error inside a field just as it does a type mismatch, so any document
    flagged as corrupt is revalidated by a syntax-only pass.

    The input could itself close the wrapper array and open another. To rule that out, it must also be well-formed as
    the value of an object field; only a single JSON value is valid in both positions.
    """
    wrapped_in_array = concat(lit('{"values":['), text, lit('],"closed":true}'))
    schema = f"values array<struct<{fields}>>, closed boolean, fault string"
    parsed = from_json(
        wrapped_in_array,
        schema,
        STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "fault"},
    )
    wrapped_in_field = concat(lit('{"value":'), text, lit(',"closed":true}'))

    def is_well_formed(document: Column) -> Column:
        return from_json(document, "closed boolean", STRICT_JSON_OPTIONS)["closed"]

    def is_valid(document: Column) -> Column:
        is_single_value = (
            document["closed"]
            & (size(document["values"]) == 1)
            & is_well_formed(wrapped_in_field)
        )
        return is_single_value & (
            document["fault"].isNull() | is_well_formed(wrapped_in_array)
        )

    return get(get(F.filter(F.array(parsed), is_valid), 0)["values"], 0)

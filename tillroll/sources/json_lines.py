"""Employee records delivered as JSON lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Everything up to the next number outside a string, and that number.
NUMBER = r'\G((?:[^"0-9-]|"(?:[^"\\]|\\.)*+")*+)(-?[0-9][0-9.eE+-]*)'
STAFF_SCHEMA = "id string, name string, age string, _corrupt string"


@dataclass(frozen=True)
class JsonScan:
    good: DataFrame
    invalid: DataFrame


def scan_json(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",)) -> JsonScan:
    """Parse JSON-object lines into ``id, name, age`` strings.

    White space around the object is ignored.  A JSON string is kept as-is, a
    JSON number becomes its text (34 gives ``'34'``), an absent or null field
    is NULL and other fields are ignored.  A line that is not exactly one JSON
    object (truncated, an array, a bare value, trailing text) goes to
    ``invalid`` with its line id.
    """
    text = F.regexp_replace(F.col(line_col), r"^\s+|\s+$", "")
    # One object: it parses alone, as the only element of an array, and as a member's value.
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    one = (F.try_parse_json(text).isNotNull() & (F.size(elements) == 1)
           & F.try_parse_json(F.concat(F.lit('{"w":'), text, F.lit("}"))).isNotNull())
    # Numbers become strings before parsing, which would rewrite 1.50 as 1.5.
    quoted = F.regexp_replace(text, NUMBER, '$1"$2"')
    parsed = lines.select(
        *keep,
        text.alias("_text"), one.alias("_one"),
        F.from_json(quoted, STAFF_SCHEMA,
                    {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}).alias("_j"),
    )
    valid = (F.col("_one") & F.col("_j").isNotNull() & F.col("_j._corrupt").isNull()
             & F.col("_text").startswith("{") & F.col("_text").endswith("}"))
    flagged = parsed.withColumn("_valid", F.coalesce(valid, F.lit(False)))
    good = flagged.where("_valid").select(*keep, "_j.id", "_j.name", "_j.age")
    invalid = flagged.where(~F.col("_valid")).select(*keep, F.col("_text").alias("line"))
    return JsonScan(good=good, invalid=invalid)


SCAN_JSON_SQL = r"""
WITH t AS (SELECT line_id, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS j FROM staff_json)
SELECT line_id, json_extract_string(j, '$.id') AS id, json_extract_string(j, '$.name') AS name,
       json_extract_string(j, '$.age') AS age
FROM t WHERE json_valid(j) AND json_type(j) = 'OBJECT'
"""

EXPLODE_CHARACTERS_SQL = r"""
WITH t AS (SELECT line_id, trim(line, ' ' || chr(9) || chr(10) || chr(13)) AS j FROM staff_json),
staff AS (SELECT line_id, json_extract_string(j, '$.name') AS name FROM t WHERE json_valid(j) AND json_type(j) = 'OBJECT')
SELECT line_id, CAST(i AS INTEGER) AS pos, substr(name, CAST(i AS BIGINT), 1) AS ch
FROM (SELECT line_id, name, unnest(generate_series(1, length(name))) AS i FROM staff WHERE name IS NOT NULL) AS s
"""

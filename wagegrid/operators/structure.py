"""What fields the landed responses hold, whatever other jobs read of them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wagegrid.functions.responses import is_valid_json

FIELDS = "path string, json_type string, responses long, occurrences long, first_called timestamp_ntz, last_called timestamp_ntz"


def response_structure(attempts: DataFrame) -> DataFrame:
    """Every path of the valid bodies with the types of its values: in how many
    attempts and how often it occurs, and when these were first and last called.

    ``$`` is the whole body, ``.name`` a member of an object and ``[]`` any element
    of an array. A name that an object repeats counts each time. Each task sends one
    row for each path and type.
    """

    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import json

        names = {tuple: "object", list: "array", str: "string", bool: "boolean", float: "number", type(None): "null"}
        found: dict[tuple[str, str], list] = {}
        for batch in batches:
            for body, called in zip(batch.column("body").to_pylist(), batch.column("called_at").cast(pa.int64()).to_pylist()):
                # Objects become tuples of pairs, so that repeated names are kept.
                own: dict[tuple[str, str], int] = {}
                left = [("$", json.loads(body, object_pairs_hook=tuple, parse_int=float))]
                while left:
                    path, value = left.pop()
                    kind = type(value)
                    own[path, names[kind]] = own.get((path, names[kind]), 0) + 1
                    if kind is tuple:
                        left += [(f"{path}.{name}", x) for name, x in value]
                    elif kind is list:
                        left += [(f"{path}[]", x) for x in value]
                for field, n in own.items():
                    seen = found.setdefault(field, [0, 0, called, called])
                    seen[:] = seen[0] + 1, seen[1] + n, min(seen[2], called), max(seen[3], called)
        rows = [(*field, *seen) for field, seen in found.items()]
        kinds = [pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64()]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
        columns[4:] = [c.cast(pa.timestamp("us")) for c in columns[4:]]
        yield pa.RecordBatch.from_arrays(columns, ["path", "json_type", "responses", "occurrences", "first_called", "last_called"])

    valid = attempts.distinct().filter(is_valid_json(F.col("body"))).select("body", "called_at")
    return valid.mapInArrow(fields, FIELDS).groupBy("path", "json_type").agg(
        F.sum("responses").alias("responses"), F.sum("occurrences").alias("occurrences"),
        F.min("first_called").alias("first_called"), F.max("last_called").alias("last_called"))

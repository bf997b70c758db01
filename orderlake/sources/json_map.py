"""Read and write string-to-number lookups stored as a JSON object, such as ``{"SP_RJ": 0.14}``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    create_map,
    explode,
    from_json,
    regexp_replace,
    to_json,
)

from orderlake.sources import files
from orderlake.sources.scratch import create_scratch_folder


def write_json_map(entries: DataFrame, path: str) -> None:
    """Write a key column and a numeric value column to one file as a JSON object. Empty input produces ``{}``.

    Tasks write comma-prefixed entries to part files, which are then streamed into the output file.
    """
    spark = entries.sparkSession
    folder = f"{create_scratch_folder(spark)}/entries"
    entry = regexp_replace(
        to_json(create_map(*entries.columns)), r"(?s)\{(.*)\}", ",$1"
    )
    entries.select(entry).write.text(folder, compression="none")
    parts = [
        f"{folder}/{name}"
        for name in files.list_nonempty_files(spark, folder)
        if name.startswith("part-")
    ]
    files.concat_files(spark, parts, path, "{", "}", skip=1)


def read_json_map(spark: SparkSession, path: str, key: str, value: str) -> DataFrame:
    """Read a file containing a single JSON object into ``key`` and ``value`` columns.

    Malformed input fails the read instead of being treated as an empty lookup.
    """
    entries = from_json("value", "map<string,double>", {"mode": "FAILFAST"})
    return spark.read.text(path, wholetext=True).select(
        explode(entries).alias(key, value)
    )

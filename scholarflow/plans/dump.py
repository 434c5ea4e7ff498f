"""Raw publication dump to typed records.

The dump holds one JSON object per record (pretty-printed or one-line) with
integers written ``NumberInt(n)``; records can be malformed or repeated. Each
record is unwrapped outside strings and parsed with the declared publication
schema on the executors; malformed records are kept and flagged, not dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarflow.config import new_output_dir
from scholarflow.sources.files import CORRUPT_COLUMN, ingest_dump, unwrap_number_int, write_json_chunks
from scholarflow.sources.schemas import PUBLICATION_SCHEMA
from scholarflow.sources.tables import load_table


def parse_dump(records: DataFrame) -> DataFrame:
    """``record_no``, every publication field, and ``malformed``."""
    parsed = ingest_dump(records, PUBLICATION_SCHEMA)
    return parsed.withColumn("malformed", F.col(CORRUPT_COLUMN).isNotNull()).drop(CORRUPT_COLUMN)


def dump_publications(spark: SparkSession, folder: str) -> DataFrame:
    """One row per dump record with its key fields parsed and a malformed flag."""
    parsed = parse_dump(load_table(spark, folder, "dump_records"))
    return parsed.select(
        "record_no", "_id", "title", "year", "n_citation",
        F.col("venue.type").alias("venue_type"), F.size("authors").alias("n_authors"), "malformed",
    )


def count_dump(records: DataFrame) -> DataFrame:
    """One row: ``records``, ``malformed`` ones, and ``distinct_ids`` of the others.

    A body is well-formed if it is exactly one JSON object, of whatever fields and types.
    A JSON reader stops after the first value, so the body is read inside an array and
    inside an object: anything that follows it makes one of the two invalid or longer.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    body = unwrap_number_int(F.col("body"))
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>", strict)
    held = F.from_json(F.concat(F.lit('{"record":'), body, F.lit("}")), "map<string,string>", strict)
    sound = F.col("body").rlike(r"^\s*\{") & (F.size(listed) == 1) & (F.size(held) == 1)
    checked = records.select(F.when(sound, listed[0]).alias("record"))
    return checked.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("record").isNull()).alias("malformed"),
        F.count_distinct(F.get_json_object("record", "$._id")).alias("distinct_ids"),
    )


def dump_publication_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records, malformed records and distinct publication ids of the raw dump."""
    return count_dump(load_table(spark, folder, "dump_records"))


def dump_to_json_lines(spark: SparkSession, folder: str, rows_per_file: int = 250_000) -> DataFrame:
    """Well-formed, de-duplicated dump records written as JSON-lines files of
    bounded size (ready for the JSON readers); returns what was written."""
    out = new_output_dir(spark, "dump_json")
    good = parse_dump(load_table(spark, folder, "dump_records")).where(~F.col("malformed"))
    write_json_chunks(good.drop("record_no", "malformed").dropDuplicates(), out, rows_per_file)
    return spark.read.schema(PUBLICATION_SCHEMA).json(out)

"""Parse the legacy scraper's CSV lines and normalise its records to the warehouse conventions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lossledger.functions import classify, csv
from lossledger.functions.text import title_case, remove_apostrophes
from lossledger.operators.reconcile import first_sightings
from lossledger.operators.skew import JoinFn, broadcast_or_salt, lookup

# Maps output column names to CSV header names.
HEADER_NAMES = {
    "category": "Equipment Category",
    "model": "Equipment Type",
    "producer": "Equipment Producer",
    "country": "Impacted Country",
    "action": "Action Type",
    "link": "Source Link",
}
# Possible load dispositions of a record line, in order of precedence.
RECORD_DISPOSITIONS = ("unreadable", "rejected", "logged", "repeated", "appended")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each record line into a ``status`` and six value columns, using its own file's header.

    The status is ``bad_header``, ``malformed`` or ``ok``. The values are null unless it is ``ok``.
    """
    line = F.col("line")
    fields = F.col("fields")
    positions = F.col("places")
    headers = (
        lines.filter(F.col("line_no") == 0)
        .withColumn("fields", csv.fields(line))
        .select(
            "file_name",
            F.array_size(fields).alias("width"),
            F.array(
                *(
                    F.array_position(fields, name).cast("int")
                    for name in HEADER_NAMES.values()
                )
            ).alias("places"),
        )
    )
    status = (
        F.when(F.coalesce(F.array_min(positions), F.lit(0)) == 0, "bad_header")
        .when(F.array_size(fields) == F.col("width"), "ok")
        .otherwise("malformed")
    )
    value_cols = [
        F.when(
            F.col("status") == "ok",
            F.nullif(F.get(fields, positions[index] - 1), F.lit("")),
        ).alias(name)
        for index, name in enumerate(HEADER_NAMES)
    ]
    return (
        broadcast_or_salt(
            lines.filter((F.col("line_no") != 0) & (line != "")), headers, "file_name"
        )
        .withColumn("fields", csv.fields(line))
        .withColumn("status", status)
        .select("file_name", "line_no", "line", "status", *value_cols)
    )


def normalise_lines(parsed_lines: DataFrame) -> DataFrame:
    """Title-case names, derive equipment types and map countries to their current names.

    Only invalid lines keep their raw text. Outcomes are not reclassified, and the single source link
    populates both ``link_original`` and ``link_final``.
    """
    return parsed_lines.withColumn("category", title_case("category")).select(
        "file_name",
        "line_no",
        "status",
        F.when(F.col("status") != "ok", F.col("line")).alias("line"),
        classify.equipment_type("category").alias("equipment_type"),
        "category",
        remove_apostrophes(title_case("model")).alias("model"),
        F.coalesce(classify.normalize_country(title_case("producer")), F.lit("")).alias(
            "producer"
        ),
        classify.normalize_country(F.col("country")).alias("country"),
        F.replace("action", F.lit(","), F.lit("")).alias("action"),
        F.col("link").alias("link_original"),
        F.col("link").alias("link_final"),
    )


def usable(lines: DataFrame) -> DataFrame:
    """Return the valid records from parsed or normalised lines."""
    return lines.filter(F.col("status") == "ok").drop("status", "line")


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that failed to parse, with ``status`` giving the reason."""
    return lines.filter(F.col("status") != "ok").select(
        "file_name", "line_no", "status", "line"
    )


def reject_reason() -> Column:
    """Return a record's rejection reason after foreign key lookup, or null if it can be loaded as a fact."""
    reason_by_column = {
        "link_original": "missing_link",
        "action": "missing_outcome",
        "side_id": "unknown_country",
        "category_id": "missing_category",
        "model": "missing_model",
        "model_id": "unknown_producer",
    }
    return F.coalesce(
        *(
            F.when(F.col(column).isNull(), reason)
            for column, reason in reason_by_column.items()
        )
    )


def filter_new_records(records: DataFrame, logged_keys: DataFrame) -> DataFrame:
    """Return records whose ``loss_key`` is not in ``logged_keys``, taking each key from its first file.

    The key excludes the outcome, so an old file never reinserts a loss with a stale outcome.
    """
    return first_sightings(records, "loss_key", logged_keys, ["file_name"])


def with_duplicate_flags(
    records: DataFrame, logged_keys: DataFrame, join_fn: JoinFn = lookup
) -> DataFrame:
    """Add ``is_logged`` (the ``loss_key`` is already loaded) and ``is_repeated`` (it is in an earlier file).

    Records with a rejection ``reason`` never cause another record to be flagged as a duplicate.
    """
    is_accepted = F.isnull("reason")
    keys = (
        records.filter(is_accepted)
        .groupBy("loss_key")
        .agg(F.min("file_name").alias("first_file"))
    )
    keys = keys.join(
        logged_keys.withColumn("is_logged", F.lit(True)), "loss_key", "left"
    )
    joined = join_fn(records.filter(is_accepted), keys, "loss_key")
    return joined.unionByName(
        records.filter(~is_accepted), allowMissingColumns=True
    ).select(
        *records.columns,
        F.isnotnull("is_logged").alias("is_logged"),
        (F.col("first_file") < F.col("file_name"))
        .eqNullSafe(True)
        .alias("is_repeated"),
    )


def file_accounts(lines: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Summarise each file with ``header_ok``, total ``records`` and a count for each of ``RECORD_DISPOSITIONS``.

    ``dispositions`` holds the ``file_name`` and ``fate`` of every record. ``problem`` is the reason a whole file
    cannot be loaded: ``unreadable_file``, ``empty_file`` or ``bad_header``. It is null for all other files.
    """
    line = F.col("line")
    required_names = F.lit(list(HEADER_NAMES.values()))
    is_valid_header = F.when(
        F.col("line_no") == 0,
        F.array_size(F.array_except(required_names, csv.fields(line))) == 0,
    )
    header_ok = F.count_if(is_valid_header) > 0
    error = (
        F.when(F.count_if(line.isNull()) > 0, "unreadable_file")
        .when(F.count_if(line != "") == 0, "empty_file")
        .when(~header_ok, "bad_header")
    )
    counts = (
        F.count_if(F.col("fate") == disposition).alias(disposition)
        for disposition in RECORD_DISPOSITIONS
    )
    by_file = lines.unionByName(
        dispositions.withColumn("line", F.lit("")), allowMissingColumns=True
    ).groupBy("file_name")
    return by_file.agg(
        header_ok.alias("header_ok"),
        F.count("fate").alias("records"),
        *counts,
        error.alias("problem"),
    )

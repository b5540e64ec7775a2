"""Streaming queries.  Each ``start_*`` function takes a streaming DataFrame
(see ``tabulon.streaming.io.read_stream``), an output location and a
checkpoint location, starts the query and returns it.  ``trigger`` is passed
to ``DataStreamWriter.trigger`` (for example ``{"availableNow": True}`` to
process what has arrived and stop, or ``{"processingTime": "1 minute"}``).
``state_partitions`` sizes the shuffle and state-store partitions of a new
query (kept in its checkpoint); by default the session's
``spark.sql.shuffle.partitions`` applies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.functions.text import trim_control
from tabulon.operators.joins import broadcast_if_small, current_labels
from tabulon.operators.ordering import topk_global
from tabulon.plans.census import classify_reports, utc_day
from tabulon.plans.customers import BUCKET_WIDTH, NAME_FIELDS, classify_lines
from tabulon.plans.staff import LOOKUP_ORDER, ranked_salaries
from tabulon.session import shuffle_partitions
from tabulon.sinks.keyed import keyed_writer
from tabulon.sinks.text import bucket_of
from tabulon.streaming.io import BATCH, changelog_writer, routed_writer, write_batch

# Reports may arrive up to this long after later-stamped ones and still count.
CENSUS_LATENESS = "6 days"


def _start(
    writer, checkpoint: str, trigger: dict | None, df: DataFrame, state_partitions: int | None = None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    with shuffle_partitions(df.sparkSession, state_partitions):
        return writer.start()


def _update_changelog(
    df: DataFrame, out: str, checkpoint: str, trigger: dict | None, state_partitions: int | None = None
) -> StreamingQuery:
    writer = df.writeStream.outputMode("update").foreachBatch(changelog_writer(out))
    return _start(writer, checkpoint, trigger, df, state_partitions)


def _update_table(
    df: DataFrame, keys: list[str], out: str, checkpoint: str, trigger: dict | None, state_partitions: int | None = None
) -> StreamingQuery:
    """Keep a result table with one row per key at ``out``; every batch replaces the rows it changed."""
    writer = df.writeStream.outputMode("update").foreachBatch(keyed_writer(out, keys))
    return _start(writer, checkpoint, trigger, df, state_partitions)


def _append_files(
    df: DataFrame,
    out: str,
    checkpoint: str,
    trigger: dict | None,
    partition_by: tuple[str, ...] = (),
    state_partitions: int | None = None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode("append").format("parquet").option("path", out)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return _start(writer, checkpoint, trigger, df, state_partitions)


def reports_once(reports: DataFrame) -> DataFrame:
    """Each report once.  Copies share rec_id and event time, so keying the
    de-duplication on both lets the watermark expire old keys from state."""
    return reports.withWatermark("reported_at", CENSUS_LATENESS).dropDuplicates(["rec_id", "reported_at"])


def start_population_by_state(
    reports: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running population totals per (country, state), in a result table at ``out``."""
    totals = reports.groupBy("country", "state").agg(F.sum(F.col("population").cast("long")).alias("total"))
    return _update_table(totals, ["country", "state"], out, checkpoint, trigger, state_partitions)


def start_census_reports_once(
    reports: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Pass every report on exactly once (append-only file output)."""
    return _append_files(reports_once(reports), out, checkpoint, trigger, state_partitions=state_partitions)


def start_census_daily_population(
    reports: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Reports and population per UTC day of event time, accepting reports up
    to six days late; days older than the watermark leave the state."""
    day = F.window("reported_at", "1 day")
    daily = (
        reports.withWatermark("reported_at", CENSUS_LATENESS)
        .groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("reports"), F.sum(F.col("population").cast("long")).alias("total"))
    )
    # Days are counted in UTC whatever the session time zone.
    report_day = utc_day("day.start")
    result = daily.select(report_day.alias("report_day"), "reports", "total")
    return _update_changelog(result, out, checkpoint, trigger, state_partitions)


def start_census_validate(
    reports: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Classify each distinct report once and append clean reports to
    ``out/outcome=clean`` and flawed ones, with their problem, to
    ``out/outcome=quarantine``, through one exactly-once file sink."""
    classified = classify_reports(reports_once(reports))
    outcome = F.when(F.col("problem") == "ok", F.lit("clean")).otherwise(F.lit("quarantine"))
    routed = classified.withColumn("outcome", outcome)
    return _append_files(routed, out, checkpoint, trigger, ("outcome",), state_partitions)


def start_line_dedupe_counts(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running counts of distinct trimmed lines, in a result table at ``out``."""
    counts = lines.groupBy(trim_control("line").alias("line")).agg(F.count(F.lit(1)).alias("n"))
    return _update_table(counts, ["line"], out, checkpoint, trigger, state_partitions)


def start_customer_lines_validate(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append accepted lines as typed rows to ``out/accepted`` and rejected
    lines with their status to ``out/quarantine``."""
    classified = classify_lines(lines)
    ok = F.col("status") == "ok"
    routes = {
        f"{out}/accepted": (ok, ["line_id", "customer_id", *NAME_FIELDS]),
        f"{out}/quarantine": (~ok, ["line_id", "src_file", "line", "status"]),
    }
    writer = classified.writeStream.outputMode("append").foreachBatch(routed_writer(routes))
    return _start(writer, checkpoint, trigger, classified, state_partitions)


def start_customer_first_by_id(
    lines: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    width: int = BUCKET_WIDTH,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Keep the first valid line of every customer id (``out/first``, each id
    emitted once) and quarantine invalid lines (``out/quarantine``).  Two
    queries share the source, each with its own checkpoint folder.

    The first line per id is kept in Spark's keyed state store, with the times of
    the first and the last batch that had the id.  A batch emits the ids for which
    both are its own, so neither the order of ids nor a clock that steps back
    makes an id come twice."""
    classified = classify_lines(lines)
    ok = F.col("status") == "ok"
    now = F.current_timestamp()  # one value per batch, kept when the batch is replayed
    firsts = classified.filter(ok).withColumn("seen", now).groupBy("customer_id").agg(
        F.min_by("line", "line_id").alias("line"), F.min("seen").alias("since"), F.max("seen").alias("latest")
    )
    new = firsts.filter(F.col("since") == F.col("latest")).select(
        "customer_id", bucket_of("customer_id", width).alias("bucket"), "line"
    )
    rejected = classified.filter(~ok).select("line_id", "src_file", "line", F.col("status").alias("reason"))
    return [
        _update_changelog(new, f"{out}/first", f"{checkpoint}/first", trigger, state_partitions),
        _append_files(
            rejected, f"{out}/quarantine", f"{checkpoint}/quarantine", trigger, state_partitions=state_partitions
        ),
    ]


def known_labels(lookup: DataFrame) -> DataFrame:
    """Current non-empty department names, broadcast when proven small."""
    labels = current_labels(lookup, "dept_id", "dept_name", LOOKUP_ORDER).filter(F.col("dept_name") != "")
    return broadcast_if_small(labels)


def start_staff_dept_lookup_join(
    records: DataFrame,
    lookup: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Append every arriving staff row whose department has a current name,
    with that name (stream-static join against the fixed lookup)."""
    joined = records.select("dept_id", "emp_name").join(known_labels(lookup), "dept_id", "inner")
    return _append_files(joined, out, checkpoint, trigger, state_partitions=state_partitions)


def start_dept_salary_totals(
    records: DataFrame,
    lookup: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running record count and salary bill per department with a current name, in
    a result table at ``out``."""
    joined = records.select("dept_id", "salary").join(known_labels(lookup), "dept_id", "inner")
    totals = joined.groupBy("dept_id", "dept_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("salary").alias("total")
    )
    return _update_table(totals, ["dept_id", "dept_name"], out, checkpoint, trigger, state_partitions)


def top_pairs_writer(out: str, k: int) -> Callable[[DataFrame, int], None]:
    """foreachBatch function keeping the ``k`` best distinct (name, salary)
    pairs: the batch's own top ``k`` are ranked together with the previous
    result and the new ``k`` rows replace it as ``out/batch_id=<id>``.
    Re-ranking is idempotent, so a replayed batch gives the same rows."""

    def write(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        best = topk_global(ranked_salaries(df), "emp_name", "salary", k).drop("rn").persist()
        try:
            candidates = best
            if batch_id > 0:
                previous = spark.read.parquet(f"{out}/{BATCH}={batch_id - 1}")
                candidates = best.unionByName(previous.select("emp_name", "salary"))
            write_batch(topk_global(candidates, "emp_name", "salary", k), out, batch_id)
        finally:
            best.unpersist()

    return write


def start_top5_salaries(
    records: DataFrame,
    out: str,
    checkpoint: str,
    trigger=None,
    k: int = 5,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """The current ``k`` highest distinct (name, salary) pairs, replaced after
    each batch."""
    writer = records.writeStream.outputMode("append").foreachBatch(top_pairs_writer(out, k))
    return _start(writer, checkpoint, trigger, records, state_partitions)


__all__ = [
    "start_census_daily_population",
    "start_census_reports_once",
    "start_census_validate",
    "start_customer_first_by_id",
    "start_customer_lines_validate",
    "start_dept_salary_totals",
    "start_line_dedupe_counts",
    "start_population_by_state",
    "start_staff_dept_lookup_join",
    "start_top5_salaries",
]

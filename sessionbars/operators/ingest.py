"""From submitted vendor files to typed, validated one-minute bars.

Inputs are two tables: `bar_loads` (one row per submitted file, with its header
cells) and `load_rows` (one row per CSV record, cells unparsed). Everything here is
per record (narrow) except the per-load summaries, which aggregate first and never
gather a whole load into one task: cadence splits each load's instants into hourly
buckets before taking gaps, and the first-issues list keeps ten lines per bucket.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionbars.functions import calendar as cal
from sessionbars.functions import text
from sessionbars.sources.store import cut_lineage
from sessionbars.sources.tables import spread

POLICIES = ("skip", "overwrite")

# Header synonyms per bar field, in priority order, after normalisation
# (trim, lower case, spaces to underscores), and the label a missing field reports.
FIELD_SYNONYMS = (
    ("time", ("datetime", "date_time", "timestamp", "time", "date"), "datetime/timestamp"),
    ("open", ("open", "o"), "open"),
    ("high", ("high", "h"), "high"),
    ("low", ("low", "l"), "low"),
    ("close", ("close", "last", "c"), "close/last"),
    ("volume", ("volume", "vol", "v"), "volume"),
    ("trades", ("#_of_trades",), "trades_count"),
)
FIELDS = tuple(f for f, _, _ in FIELD_SYNONYMS)
# Labels used in rejection reasons, per field.
REASON_LABELS = {"time": "timestamp", "open": "open", "high": "high", "low": "low", "close": "close/last",
                 "volume": "volume", "trades": "trades_count"}

LOAD_ORDER = ["requested_at", "load_id"]


# --- header and arguments -----------------------------------------------------------

def header_resolve(bar_loads: DataFrame) -> DataFrame:
    """Zero-based cell position of each bar field in each load's header, and the missing labels.

    A field takes its first synonym present; when several cells normalise to it,
    the last of them wins.
    """
    norm = F.transform("header", lambda h: F.regexp_replace(F.lower(text.strip_ws(h)), " ", "_"))
    df = bar_loads.select("load_id", norm.alias("_h"))
    n = F.size("_h")
    cols = []
    for field, synonyms, _ in FIELD_SYNONYMS:
        rev = [F.array_position(F.reverse(F.col("_h")), s) for s in synonyms]
        pos = F.coalesce(*[F.when(r > 0, n - r) for r in rev])
        cols.append(pos.cast("int").alias(f"{field}_pos"))
    df = df.select("load_id", *cols)
    missing = F.concat_ws(", ", F.array(*[F.when(F.col(f"{f}_pos").isNull(), F.lit(label))
                                          for f, _, label in FIELD_SYNONYMS]))
    return df.withColumn("missing", missing)


def load_preflight(bar_loads: DataFrame, zones: list[str]) -> DataFrame:
    """Argument and header checks of each load before any record is read."""
    heads = header_resolve(bar_loads).select("load_id", "missing")
    df = bar_loads.select("load_id", "input_timezone", "merge_policy", "file_name").join(heads, "load_id")
    zone_ok = text.in_name_list(F.col("input_timezone"), zones)
    policy_ok = F.col("merge_policy").isin(*POLICIES)
    name_ok = F.lower(F.col("file_name")).endswith(".csv")
    missing_ok = F.col("missing") == ""
    reason = (F.when(~zone_ok, F.lit("bad_timezone")).when(~policy_ok, F.lit("bad_merge_policy"))
              .when(~name_ok, F.lit("bad_file_name")).when(~missing_ok, F.lit("missing_columns")))
    return df.select("load_id", zone_ok.alias("zone_ok"), policy_ok.alias("policy_ok"), name_ok.alias("name_ok"),
                     F.col("missing").alias("missing_fields"), reason.isNull().alias("is_accepted"),
                     reason.alias("reason"))


# --- records ------------------------------------------------------------------------

def csv_bar_scan(bar_loads: DataFrame, load_rows: DataFrame) -> DataFrame:
    """Seven raw text fields per record, picked by the load's own header (untrimmed).

    Records of loads whose header lacks a field are not returned; a record with too
    few cells gives NULL for the fields it lacks.
    """
    heads = header_resolve(bar_loads).where(F.col("missing") == "").drop("missing")
    rows = load_rows.select("load_id", "line", "cells").join(heads, "load_id")
    return rows.select("load_id", "line", *[
        F.try_element_at(F.col("cells"), F.col(f"{f}_pos") + 1).alias(f"{f}_raw") for f in FIELDS])


def _settle(df: DataFrame, keys: list[str], derived: list[str]) -> DataFrame:
    """Compute the derived columns once and let later filters refer to them, not re-inline them.

    Catalyst pushes a filter such as `ts_utc IS NOT NULL` down through projections by
    substituting each column's full expression; for the layered parsing rules that
    substitution grows past the JVM's method size and codegen falls back to slow
    interpretation. A one-row `inline` generator is evaluated like a projection, but
    predicates on generated columns stay above it.
    """
    return df.select(*keys, F.inline(F.array(F.struct(*derived))))


def _zone_flags(bar_loads: DataFrame, zones: list[str]) -> DataFrame:
    zone = F.col("input_timezone")
    return bar_loads.select("load_id", zone.alias("zone"), text.conversion_zone(zone).alias("_tz"),
                            text.in_name_list(zone, zones).alias("_zone_ok"))


def _with_times(records: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep` of each record, and its trimmed time cell `_t_time` parsed in the zone `_tz`.

    Adds `kind`, `local_time`, `ts_utc` and `is_nonexistent`; a blank cell leaves both times NULL.
    """
    t = F.col("_t_time")
    digits = t.rlike(r"^[0-9]+$")
    epoch = F.when(digits, t.try_cast("bigint"))
    df = records.select(*keep, "_tz", "_zone_ok", F.when(epoch <= text.MAX_EPOCH_SECONDS, epoch).alias("_epoch"),
                        text.local_time(t).alias("local_time"))
    local, wall, z = F.col("local_time"), F.col("_wall"), F.col("_tz")
    df = df.select("*", F.when(F.col("_zone_ok"), cal.wall_to_epoch_utc(local)).alias("_wall"))
    df = df.select("*", cal.local_seconds_to_epoch(wall, z).alias("_conv"))
    df = df.select("*", (cal.local_seconds(F.col("_conv"), z) != wall).alias("_gap"))
    has_epoch = F.col("_epoch").isNotNull()
    return df.select(
        *keep, F.when(has_epoch, "epoch").when(local.isNotNull(), "local").otherwise("bad").alias("kind"), "local_time",
        F.when(has_epoch, F.col("_epoch")).when(~F.col("_gap"), F.col("_conv")).alias("ts_utc"),
        F.when(has_epoch, False).otherwise(F.col("_gap")).alias("is_nonexistent"))


def parse_timestamps(scan: DataFrame, bar_loads: DataFrame, zones: list[str]) -> DataFrame:
    """Kind ('epoch', 'local' or 'bad'), wall time and instant of each non-blank time cell.

    All-digit cells are epoch seconds (ignoring the zone). Local times convert in the
    load's zone; a time in a spring-forward gap is flagged nonexistent with a NULL
    instant, and a repeated autumn time takes the earlier instant.
    """
    cells = (scan.select("load_id", "line", text.strip_ws(F.col("time_raw")).alias("_t_time"))
             .where(F.col("_t_time") != "").join(_zone_flags(bar_loads, zones), "load_id"))
    return _settle(_with_times(cells, ["load_id", "line"]), ["load_id", "line"],
                   ["kind", "local_time", "ts_utc", "is_nonexistent"])


def localize_to_utc(parsed: DataFrame, bar_loads: DataFrame, zones: list[str]) -> DataFrame:
    """Vendor wall times to instants with their zone offset and a clock-change status.

    status is 'bad_zone', 'nonexistent' (forward change), 'ambiguous' (the time occurs
    twice; the earlier instant is kept) or 'ok'. Ambiguity is found by reading the
    zone's offset six hours before and after the first candidate instant, which
    brackets any single clock change.
    """
    df = parsed.where(F.col("kind") == "local").select("load_id", "line", "local_time") \
        .join(_zone_flags(bar_loads, zones), "load_id")
    z = F.col("_tz")
    w = F.col("local_time")
    wall_epoch = cal.wall_to_epoch_utc(w)  # the wall time read as if it were UTC

    def offset_at(ts: Column) -> Column:
        return F.timestamp_diff("SECOND", cal.utc_wall(ts), F.convert_timezone(F.lit("UTC"), z, cal.utc_wall(ts)))

    def local_of(ts: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), z, cal.utc_wall(ts))

    t1 = F.when(F.col("_zone_ok"), cal.local_to_epoch(w, z))
    df = df.withColumn("_t1", t1)
    t1c = F.col("_t1")
    before = wall_epoch - offset_at(t1c - 6 * 3600)
    after = wall_epoch - offset_at(t1c + 6 * 3600)
    df = df.withColumn("_before", before).withColumn("_after", after)
    exists = local_of(t1c) == w
    alt_before = (F.col("_before") != t1c) & (local_of(F.col("_before")) == w)
    alt_after = (F.col("_after") != t1c) & (local_of(F.col("_after")) == w)
    ambiguous = exists & (alt_before | alt_after)
    earliest = F.least(t1c, F.when(alt_before, F.col("_before")), F.when(alt_after, F.col("_after")))
    status = (F.when(~F.col("_zone_ok"), F.lit("bad_zone")).when(~exists, F.lit("nonexistent"))
              .when(ambiguous, F.lit("ambiguous")).otherwise(F.lit("ok")))
    df = df.withColumn("status", status).withColumn(
        "ts_utc", F.when(F.col("status").isin("ok", "ambiguous"), earliest))
    offset = (offset_at(F.col("ts_utc")) / 60).cast("int")
    out = df.select("load_id", "line", "zone", "local_time", "ts_utc", offset.alias("offset_minutes"), "status")
    return _settle(out, ["load_id", "line", "zone", "local_time"], ["ts_utc", "offset_minutes", "status"])


def checked_records(scan: DataFrame, bar_loads: DataFrame, zones: list[str]) -> DataFrame:
    """Every scanned record as a typed bar with the first rule it breaks (`reason`, NULL if none).

    One pass over the records: only the small table of loads is joined, for the time zone.
    """
    numbers = ("open", "high", "low", "close")
    counts = ("volume", "trades")
    stripped = text.strip_each([F.coalesce(f"{f}_raw", F.lit("")) for f in FIELDS])
    cells = scan.select("load_id", "line", *[t.alias(f"_t_{f}") for f, t in zip(FIELDS, stripped, strict=True)]
                        ).join(_zone_flags(bar_loads, zones), "load_id")
    df = _with_times(cells, ["load_id", "line", *[f"_t_{f}" for f in FIELDS]])
    # Steps of their own: a longer generated method is left uncompiled by the JVM.
    parsed = text.parse_each([F.col(f"_t_{f}") for f in (*numbers, *counts)])
    df = df.select("load_id", "line", "kind", "local_time", "ts_utc", *[f"_t_{f}" for f in FIELDS],
                   *[v.alias(f"_n_{f}") for f, v in zip((*numbers, *counts), parsed, strict=True)])
    finite = {f: text.finite(F.col(f"_n_{f}")) for f in (*numbers, *counts)}
    df = df.select("*", *[finite[f].alias(f) for f in numbers], *[finite[f].try_cast("bigint").alias(f) for f in counts])
    rules = [(F.col(f"_t_{f}") == "", f"missing {REASON_LABELS[f]}") for f in FIELDS]
    rules.append((F.col("kind") == "bad", "bad timestamp"))
    rules += [(F.col(f).isNull(), f"bad {REASON_LABELS[f]}") for f in (*numbers, *counts)]
    rules += [(F.col("volume") < 0, "volume must be >= 0"), (F.col("trades") < 0, "trades_count must be >= 0"),
              (F.col("high") < F.col("low"), "high must be >= low")]
    reason = F.coalesce(*[F.when(broken, label) for broken, label in rules])
    out = df.select("load_id", "line", "ts_utc", "local_time", *numbers, "volume",
                    F.col("trades").alias("trades_count"), reason.alias("reason"))
    return _settle(out, ["load_id", "line"], out.columns[2:])


def validate_bars(checked: DataFrame) -> DataFrame:
    """Records passing every rule, as typed bars (ts_utc NULL for nonexistent or bad-zone local times)."""
    return checked.where(F.col("reason").isNull()).drop("reason")


def reject_report(checked: DataFrame) -> DataFrame:
    """Rejected records with their line and the first rule they break."""
    return checked.where(F.col("reason").isNotNull()).select("load_id", "line", "reason")


def reject_counts(bar_loads: DataFrame, load_rows: DataFrame, checked: DataFrame,
                  first_n: int = 10, bucket_lines: int = 1024) -> DataFrame:
    """Read, accepted and rejected records per load, and the first issues of loads with nothing usable.

    The first issues of a load come from line buckets: each bucket keeps its `first_n`
    lowest rejected lines, and only the lowest buckets holding the first `first_n`
    rejects are merged, so no task ever holds a whole load's rejects.
    """
    heads = header_resolve(bar_loads).where(F.col("missing") == "").select("load_id")
    read = load_rows.groupBy("load_id").agg(F.count(F.lit(1)).alias("row_count_read"))
    per_load = checked.groupBy("load_id").agg(
        F.count_if(F.col("reason").isNull()).alias("row_count_accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("row_count_rejected"))
    summary = (heads.join(read, "load_id", "left").join(per_load, "load_id", "left")
               .select("load_id", *[F.coalesce(F.col(c), F.lit(0).cast("bigint")).alias(c)
                                    for c in ("row_count_read", "row_count_accepted", "row_count_rejected")]))
    summary = summary.withColumn("all_rejected", F.col("row_count_accepted") == 0)

    dead = summary.where("all_rejected").select("load_id")
    rejects = checked.where(F.col("reason").isNotNull()).join(dead, "load_id", "left_semi") \
        .withColumn("_b", F.floor(F.col("line") / bucket_lines))
    issue = F.struct(F.col("line"), F.col("reason"))
    buckets = rejects.groupBy("load_id", "_b").agg(
        F.count(F.lit(1)).alias("_n"), F.slice(F.array_sort(F.collect_list(issue)), 1, first_n).alias("_top"))
    before = Window.partitionBy("load_id").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    kept = buckets.withColumn("_prior", F.coalesce(F.sum("_n").over(before), F.lit(0))) \
        .where(F.col("_prior") < first_n)
    firsts = kept.groupBy("load_id").agg(
        F.slice(F.array_sort(F.flatten(F.collect_list("_top"))), 1, first_n).alias("_issues"))
    text_col = F.array_join(F.transform("_issues", lambda i: F.concat(F.lit("line "), i["line"].cast("string"),
                                                                       F.lit(": "), i["reason"])), "\n")
    firsts = firsts.select("load_id", text_col.alias("first_issues"))
    return summary.join(firsts, "load_id", "left").select(
        "load_id", "row_count_read", "row_count_accepted", "row_count_rejected", "all_rejected",
        F.when(F.col("all_rejected"), F.col("first_issues")).alias("first_issues"))


def consecutive_gaps(instants: DataFrame, group_col: str, ts_col: str = "ts_utc",
                     bucket_seconds: int = 3600) -> DataFrame:
    """(group, gap) for each pair of neighbouring distinct instants of a group.

    The lag runs inside (group, hour bucket) partitions; the first instant of a
    bucket takes its gap from the previous non-empty bucket's last instant, found by
    a second lag over one row per bucket. A group of any size is thus spread over
    many tasks.
    """
    d = instants.select(group_col, ts_col).distinct().withColumn("_b", F.floor(F.col(ts_col) / bucket_seconds))
    w_in = Window.partitionBy(group_col, "_b").orderBy(ts_col)
    inner = d.select(group_col, (F.col(ts_col) - F.lag(ts_col).over(w_in)).alias("gap")).where("gap is not null")
    edges = d.groupBy(group_col, "_b").agg(F.min(ts_col).alias("_lo"), F.max(ts_col).alias("_hi"))
    w_b = Window.partitionBy(group_col).orderBy("_b")
    cross = edges.select(group_col, (F.col("_lo") - F.lag("_hi").over(w_b)).alias("gap")).where("gap is not null")
    return inner.unionByName(cross)


def cadence_check(accepted: DataFrame) -> DataFrame:
    """Upper median gap between each load's distinct accepted instants; passes iff it is 60 s.

    The median is the gap at zero-based index floor(n_gaps / 2) in ascending order,
    read off a histogram of gap values (few distinct values per load).
    """
    inst = accepted.where(F.col("ts_utc").isNotNull()).select("load_id", "ts_utc")
    hist = consecutive_gaps(inst, "load_id").groupBy("load_id", "gap").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.partitionBy("load_id").orderBy("gap")
    hist = hist.select("load_id", "gap", "_c",
                       F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
                       F.sum("_c").over(Window.partitionBy("load_id")).alias("_total"))
    median = hist.where(F.col("_cum") > F.floor(F.col("_total") / 2)).groupBy("load_id").agg(
        F.min("gap").alias("median_gap_s"), F.max("_total").alias("_gaps"))
    # There is one gap less than there are distinct instants.
    out = inst.select("load_id").distinct().join(median, "load_id", "left").withColumn(
        "n_instants", F.coalesce("_gaps", F.lit(0).cast("bigint")) + 1)
    med = F.when(F.col("n_instants") >= 2, F.col("median_gap_s")).cast("bigint")
    return out.select("load_id", "n_instants", med.alias("median_gap_s"),
                      F.coalesce(med == 60, F.lit(False)).alias("passes"))


def load_outcomes(bar_loads: DataFrame, preflight: DataFrame, accepted: DataFrame, cadence: DataFrame) -> DataFrame:
    """Whether each load succeeds, and if not the first reason, in the order the checks run."""
    acc = accepted.groupBy("load_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("ts_utc").isNull() & F.col("local_time").isNotNull()).alias("_nonexistent"))
    df = (bar_loads.select("load_id").join(preflight.select("load_id", "reason"), "load_id", "left")
          .join(acc, "load_id", "left").join(cadence.select("load_id", "n_instants", "median_gap_s"), "load_id", "left"))
    n_acc = F.coalesce(F.col("_n"), F.lit(0).cast("bigint"))
    code = (F.when(F.col("reason").isNotNull(), F.col("reason"))
            .when(n_acc == 0, F.lit("no_valid_rows"))
            .when(F.col("_nonexistent") > 0, F.lit("nonexistent_time"))
            .when(F.coalesce(F.col("n_instants"), F.lit(0)) < 2, F.lit("too_few_instants"))
            .when(F.col("median_gap_s") != 60, F.lit("bad_cadence")))
    pre_ok = F.col("reason").isNull()
    return df.select("load_id", F.when(code.isNull(), F.lit("success")).otherwise(F.lit("failed")).alias("status"),
                     code.alias("failure_code"), F.when(pre_ok, n_acc).otherwise(F.lit(0).cast("bigint"))
                     .alias("n_accepted"), F.when(pre_ok, F.col("median_gap_s")).alias("median_gap_s"))


def trading_day_fields(accepted: DataFrame) -> DataFrame:
    """CT minute of day and trading date (17:00 rollover) of each accepted record with an instant."""
    df = accepted.where(F.col("ts_utc").isNotNull())
    return df.select("load_id", "line", "ts_utc", cal.trading_date_int("ts_utc").alias("trading_date_ct_int"),
                     cal.ct_minute_of_day("ts_utc").alias("ct_minute_of_day"))


def batch_duplicate_keys(accepted: DataFrame) -> DataFrame:
    """Instants a file delivers more than once, the line kept (lowest) and whether values differ."""
    df = accepted.where(F.col("ts_utc").isNotNull())
    vals = F.struct("open", "high", "low", "close", "volume", "trades_count")
    return (df.groupBy("load_id", "ts_utc")
            .agg(F.count(F.lit(1)).alias("n_records"), F.min("line").alias("kept_line"),
                 (F.count_distinct(vals) > 1).alias("values_differ"))
            .where(F.col("n_records") > 1))


# --- entry points over the two load tables -----------------------------------------

class LoadChecks:
    """The ingest operators over one pair of load tables; each frame is built on first use."""

    def __init__(self, spark: SparkSession, bar_loads: DataFrame, load_rows: DataFrame):
        self.spark = spark
        self.bar_loads = bar_loads
        self.load_rows = spread(load_rows)

    @cached_property
    def zones(self) -> list[str]:
        return text.valid_zone_names(self.spark)

    @cached_property
    def preflight(self) -> DataFrame:
        return load_preflight(self.bar_loads, self.zones)

    @cached_property
    def scan(self) -> DataFrame:
        return csv_bar_scan(self.bar_loads, self.load_rows)

    @cached_property
    def parsed(self) -> DataFrame:
        return parse_timestamps(self.scan, self.bar_loads, self.zones)

    @cached_property
    def records(self) -> DataFrame:
        """Every scanned record as a typed bar with the first rule it breaks; lazy, for jobs that read it once."""
        return checked_records(self.scan, self.bar_loads, self.zones)

    @cached_property
    def checked(self) -> DataFrame:
        """The same records written once, for jobs that read them several times."""
        return cut_lineage(self.records)

    @cached_property
    def accepted(self) -> DataFrame:
        return validate_bars(self.checked)

    @cached_property
    def rejects(self) -> DataFrame:
        return reject_report(self.checked)

    @cached_property
    def cadence(self) -> DataFrame:
        return cadence_check(self.accepted)

    @cached_property
    def outcomes(self) -> DataFrame:
        return cut_lineage(load_outcomes(self.bar_loads, self.preflight, self.accepted, self.cadence))

    def reject_counts(self) -> DataFrame:
        return reject_counts(self.bar_loads, self.load_rows, self.checked)

    def localized(self) -> DataFrame:
        return localize_to_utc(self.parsed, self.bar_loads, self.zones)

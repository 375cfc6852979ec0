"""Change-data-capture (CDC) messages: parsing, routing and snapshots.

Two message formats are handled without knowing any table's schema:

* Canal: one message per statement, ``table`` and ``type`` plus ``data``, an
  array of changed rows (values as text), ``es`` the statement time and
  ``id`` a message number.
* Maxwell: one message per row, ``type``, ``table``, ``data`` (typed values),
  ``ts`` in epoch seconds and ``xid``; bootstrap runs are framed by
  ``bootstrap-start`` and ``bootstrap-complete`` markers.

Each changed row is routed to the topic of its table (``<prefix><TABLE>``),
keyed ``<table>_<id>``, with the row as compact JSON without null members.
Messages that cannot be routed get a ``reject_reason`` instead of failing
the batch. All of this is narrow: no shuffle before the sink, so the
``(partition, offset, pos)`` order of a source partition is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidepool.functions.json import (compact_object, is_object, is_text, json_type, text,
                                     with_parsed_object)

CANAL_PREFIX = "ODS_CANAL_"
MAXWELL_PREFIX = "ODS_MAXWELL_"
BOOTSTRAP_MARKERS = ("bootstrap-start", "bootstrap-complete")
RECORD_COLUMNS = ["topic", "partition", "offset", "timestamp", "value"]


def _msg() -> Column:
    return F.col("_msg")


def parse_canal(records: DataFrame) -> DataFrame:
    """Canal envelopes: ``table``, ``type``, ``es``, ``msg_id``, ``data``
    (array of VARIANT rows) and ``reject_reason``.

    Accepted: one JSON object, not a schema change, with a text ``table``
    and a ``data`` array whose elements are all objects (an empty array is
    accepted and routes nothing).
    """
    df = with_parsed_object(records.select(*RECORD_COLUMNS), "value", "_msg")
    m = _msg()
    data = F.try_variant_get(m, "$.data", "array<variant>")
    rows_ok = F.forall(data, lambda e: is_object(e))
    is_ddl = F.coalesce(F.try_variant_get(m, "$.isDdl", "boolean"), F.lit(False))
    reason = (F.when(m.isNull(), F.lit("not_json"))
              .when(is_ddl, F.lit("schema_change"))
              .when(~is_text(m, "$.table"), F.lit("no_table"))
              .when(data.isNull(), F.lit("no_data"))
              .when(~rows_ok, F.lit("bad_row")))
    return df.select(
        *RECORD_COLUMNS,
        text(m, "$.table").alias("table"),
        text(m, "$.type").alias("type"),
        F.try_variant_get(m, "$.es", "bigint").alias("es"),
        F.try_variant_get(m, "$.id", "bigint").alias("msg_id"),
        data.alias("data"),
        reason.alias("reject_reason"))


def explode_canal(envelopes: DataFrame) -> DataFrame:
    """One row per element of each accepted envelope's ``data``, with its
    0-based ``pos`` and the element as the VARIANT ``row``."""
    ok = envelopes.filter(F.col("reject_reason").isNull())
    return ok.select(
        *[c for c in ok.columns if c not in ("data", "reject_reason")],
        F.posexplode("data").alias("pos", "row"))


def parse_maxwell(records: DataFrame) -> DataFrame:
    """Maxwell messages: ``type``, ``table``, ``ts``, ``xid``, ``row`` and
    ``reject_reason``, plus ``is_marker`` for bootstrap frame markers.

    Markers route nothing and are not rejects. Other messages are accepted
    when they are one JSON object with text ``type`` and ``table`` and an
    object ``data``; deletes and ``bootstrap-insert`` pass.
    """
    df = with_parsed_object(records.select(*RECORD_COLUMNS), "value", "_msg")
    m = _msg()
    type_ok = is_text(m, "$.type")
    row = F.variant_get(m, "$.data", "variant")
    is_marker = m.isNotNull() & type_ok & text(m, "$.type").isin(*BOOTSTRAP_MARKERS)
    reason = (F.when(m.isNull(), F.lit("not_json"))
              .when(is_marker, F.lit(None))
              .when(~type_ok, F.lit("no_type"))
              .when(~is_text(m, "$.table"), F.lit("no_table"))
              .when(~F.coalesce(is_object(row), F.lit(False)), F.lit("no_data")))
    return df.select(
        *RECORD_COLUMNS,
        text(m, "$.table").alias("table"),
        text(m, "$.type").alias("type"),
        F.try_variant_get(m, "$.ts", "bigint").alias("ts"),
        F.try_variant_get(m, "$.xid", "bigint").alias("xid"),
        row.alias("row"),
        F.coalesce(is_marker, F.lit(False)).alias("is_marker"),
        reason.alias("reject_reason"))


def maxwell_rows(messages: DataFrame) -> DataFrame:
    """Accepted Maxwell messages, bootstrap markers dropped."""
    return messages.filter(~F.col("is_marker") & F.col("reject_reason").isNull())


def row_id(row: Column | None = None) -> Column:
    """The changed row's ``id`` as text, null when absent or JSON null."""
    return text(F.col("row") if row is None else row, "$.id")


def route(rows: DataFrame, prefix: str) -> DataFrame:
    """Adds the output ``topic``, ``key`` and ``value`` of each changed row.

    ``topic`` is ``prefix`` plus the upper-cased table; ``key`` is the table
    in its own case, ``_`` and the row id (``null`` without one); ``value``
    is the row as compact JSON without null members. The source ``topic`` is
    kept as ``source_topic``.
    """
    return (rows.withColumnRenamed("topic", "source_topic")
            .withColumn("topic", F.concat(F.lit(prefix), F.upper("table")))
            .withColumn("key", F.concat(F.col("table"), F.lit("_"),
                                        F.coalesce(row_id(), F.lit("null"))))
            .withColumn("value", compact_object(F.col("row"))))


def canal_routed(records: DataFrame) -> DataFrame:
    """Canal records routed: ``partition, offset, pos, topic, key, value,
    type``, plus the row and envelope fields for further use."""
    return route(explode_canal(parse_canal(records)), CANAL_PREFIX)


def maxwell_routed(records: DataFrame) -> DataFrame:
    """Maxwell records routed: ``partition, offset, topic, key, value,
    type``, plus the row and message fields for further use."""
    return route(maxwell_rows(parse_maxwell(records)), MAXWELL_PREFIX)


def rejects(parsed: DataFrame) -> DataFrame:
    """Rejected records of a parsed frame, with ``reject_reason``."""
    return (parsed.filter(F.col("reject_reason").isNotNull())
            .select(*RECORD_COLUMNS, "reject_reason"))


def canal_changes(records: DataFrame, table: str | None = None) -> DataFrame:
    """Changed rows with an id, from accepted Canal envelopes.

    Columns: ``table, id, type, es, msg_id, pos, row`` and the record
    position. ``table`` restricts to one source table (exact case).
    """
    rows = explode_canal(parse_canal(records))
    if table is not None:
        rows = rows.filter(F.col("table") == F.lit(table))
    return rows.withColumn("id", row_id()).filter(F.col("id").isNotNull())


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   columns: list[str]) -> DataFrame:
    """For each key, the row that is greatest in ``order`` (nulls lowest).

    A grouped ``max`` of a struct: combined on the map side, so a row that
    changes very often does not overload one task.
    """
    rest = [c for c in columns if c not in keys and c not in order]
    winner = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(
        *keys, *[F.col(f"_w.{c}").alias(c) for c in order + rest])


def canal_snapshot(records: DataFrame) -> DataFrame:
    """Current state of every row, per table and id, after applying all
    Canal changes in ``(es, msg_id, pos)`` order; deleted rows are absent."""
    changes = canal_changes(records).withColumn("row_json", compact_object(F.col("row")))
    latest = latest_per_key(changes, ["table", "id"], ["es", "msg_id", "pos"],
                            ["type", "row_json"])
    return (latest.filter(~F.coalesce(F.col("type") == F.lit("DELETE"), F.lit(False)))
            .select("table", "id", "row_json", F.col("type").alias("last_type")))


MAXWELL_ORDER = ["ts", "xid", "partition", "offset"]


def maxwell_changes(records: DataFrame) -> DataFrame:
    """Changed rows with an id, from accepted Maxwell messages."""
    rows = maxwell_rows(parse_maxwell(records))
    return rows.withColumn("id", row_id()).filter(F.col("id").isNotNull())


def maxwell_snapshot(records: DataFrame) -> DataFrame:
    """Current state of every row, per table and id, after applying all
    Maxwell changes in ``(ts, xid, partition, offset)`` order."""
    changes = maxwell_changes(records).withColumn("row_json", compact_object(F.col("row")))
    latest = latest_per_key(changes, ["table", "id"], MAXWELL_ORDER, ["type", "row_json"])
    return (latest.filter(F.col("type") != "delete")
            .select("table", "id", "row_json", F.col("type").alias("last_type")))


def maxwell_history(records: DataFrame) -> DataFrame:
    """Every version of every row with the time it was valid: from
    ``valid_from`` up to, not including, ``valid_to`` (null: still valid).

    Of several changes of a row in one second only the last counts, so
    versions never overlap. A delete ends a version and starts none.
    """
    changes = maxwell_changes(records).withColumn("row_json", compact_object(F.col("row")))
    last = latest_per_key(changes, ["table", "id", "ts"], MAXWELL_ORDER[1:], ["type", "row_json"])
    in_time = Window.partitionBy("table", "id").orderBy(F.col("ts").asc_nulls_first())
    return (last.withColumn("valid_to", F.lead("ts").over(in_time))
            .filter(F.col("type") != "delete")
            .select("table", "id", F.col("ts").alias("valid_from"), "valid_to", "row_json"))


# Time that one task sorts at once when looking for changes of type.
HISTORY_SLICE_MS = 3_600_000


def canal_column_history(records: DataFrame) -> DataFrame:
    """Every column of every source table with its types over time.

    Canal messages carry the types of their table's columns. One row per longest
    run of messages that agree on a column's type, numbered by ``version``, with
    the times of its first and last message and their number. Messages without
    the column neither end a run nor count.

    Runs of messages that agree on all types are found first, so that columns are
    told apart once a run and not once a message. Runs are found within an hour and
    then joined, so a table that changes all the time is not sorted in one task.
    """
    m = _msg()
    at = ["es", "msg_id", "partition", "offset"]
    types = F.variant_get(m, "$.mysqlType", "variant")
    reports = (with_parsed_object(records.select(*RECORD_COLUMNS), "value", "_msg")
               .where(is_text(m, "$.table") & (json_type(m, "$.es") == "BIGINT"))
               .select(text(m, "$.table").alias("table"), F.try_variant_get(m, "$.es", "bigint").alias("es"),
                       F.try_variant_get(m, "$.id", "bigint").alias("msg_id"), "partition", "offset",
                       F.to_json(types).alias("type"))
               .where(F.col("type").startswith("{"))
               .withColumn("_hour", F.floor(F.col("es") / HISTORY_SLICE_MS)))

    def runs(rows: DataFrame, by: list[str], order: list[str], **totals: Column) -> DataFrame:
        """Neighbours of equal type as one row, numbered from 1."""
        in_order = Window.partitionBy(*by).orderBy(*order)
        changed = F.when(F.lag("type").over(in_order) == F.col("type"), 0).otherwise(1)
        return (rows.withColumn("_changed", changed).withColumn("version", F.sum("_changed").over(in_order))
                .groupBy(*by, "version").agg(F.first("type").alias("type"),
                                             *[total.alias(name) for name, total in totals.items()]))

    hourly = Window.partitionBy("table", "_hour").orderBy(*at)
    # Copies of a record follow each other.
    copy = F.lag(F.struct(*at)).over(hourly).eqNullSafe(F.struct(*at))
    agreeing = runs(reports.withColumn("_new", ~copy), ["table", "_hour"], at, first_es=F.min("es"),
                    last_es=F.max("es"), messages=F.count_if("_new"), _first=F.min(F.struct(*at)))
    column, each = ["table", "column_name"], F.col("_type")
    by_column = (agreeing.select("table", "_hour", "first_es", "last_es", "messages", "_first", F.explode(
        F.try_variant_get(F.parse_json("type"), "$", "map<string,variant>")).alias("column_name", "_type"))
                 .where(is_text(each, "$")).withColumn("type", text(each, "$")).drop("_type"))
    joined = {"first_es": F.min("first_es"), "last_es": F.max("last_es"), "messages": F.sum("messages")}
    pieces = runs(by_column, [*column, "_hour"], ["_first"], **joined, _first=F.min("_first"))
    whole = runs(pieces.drop("version"), column, ["_first"], **joined)
    return whole.select(*column, F.col("version").cast("int").alias("version"), "type", "first_es",
                        "last_es", "messages")


def plain_number(number: Column) -> Column:
    """The text of a number without an exponent, needless zeros or plus sign:
    equal for equal values, however many digits they have. Null for other text."""
    is_number = number.rlike(r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z")
    written_out = F.when(number.rlike("[eE]"), number.try_cast("decimal(38,10)").cast("string")).otherwise(number)
    digits = F.regexp_replace(F.regexp_replace(written_out, r"^([+-]?)0*(?=[0-9.])", "$1"),
                              r"(\.[0-9]*?)0+$", "$1")
    bare = F.regexp_replace(F.regexp_replace(digits, r"\.$", ""), r"^\+", "")
    whole = F.regexp_replace(bare, r"^(-?)(?=\.|$)", "$10")
    return F.when(is_number, F.when(whole == "-0", F.lit("0")).otherwise(whole))


def reconcile(canal: DataFrame, maxwell: DataFrame) -> DataFrame:
    """Where two snapshots of the same tables disagree.

    One row per key that only one of them has (``only_canal``,
    ``only_maxwell``) and one per differing member of a key that both have.
    Canal sends all values as text, so a Maxwell number agrees with a text of
    the same exact value.
    """
    def members(side: str) -> Column:
        return F.try_variant_get(F.try_parse_json(F.col(side)), "$", "map<string,variant>")

    both = (canal.select("table", "id", F.col("row_json").alias("_c"))
            .join(maxwell.select("table", "id", F.col("row_json").alias("_m")), ["table", "id"], "full"))
    one_sided = (F.when(F.col("_m").isNull(), F.lit("only_canal"))
                 .when(F.col("_c").isNull(), F.lit("only_maxwell")))
    rows = both.select("table", "id", one_sided.alias("_only"), members("_c").alias("_c"),
                       members("_m").alias("_m"))
    names = F.when(F.col("_only").isNotNull(), F.array(F.lit(""))).otherwise(
        F.array_union(F.map_keys("_c"), F.map_keys("_m")))
    values = (rows.withColumn("column_name", F.explode(names))
              .withColumn("_cv", F.try_element_at("_c", F.col("column_name")))
              .withColumn("_mv", F.try_element_at("_m", F.col("column_name"))))
    spelled = lambda v: F.coalesce(text(v, "$"), F.to_json(v))
    c, m = spelled(F.col("_cv")), spelled(F.col("_mv"))
    m_is_number = ~is_text(F.col("_mv"), "$") & plain_number(m).isNotNull()
    agree = (c == m) | (m_is_number & (plain_number(c) == plain_number(m)))
    return (values.filter(F.col("_only").isNotNull() | ~F.coalesce(agree, F.lit(False)))
            .select("table", "id", "column_name",
                    F.coalesce("_only", F.lit("differs")).alias("status")))

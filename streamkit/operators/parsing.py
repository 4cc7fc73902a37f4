"""Delimited-line parsing: raw feed lines to typed rows plus rejects.

A :class:`Layout` states how a feed's line splits and which field holds what.
:func:`parse_delimited` turns it into one narrow projection (no shuffle), so the
parse fuses with the scan in a single codegen stage. :func:`write_ingest` writes
typed rows and quarantined lines in one pass, partitioned by outcome.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamkit.functions.text import split_all, split_fields, to_double, to_int, trim_ws

VALID = "_valid"


@dataclass(frozen=True)
class Field:
    """One typed field: output ``name`` taken from position ``index``.

    ``kind`` is ``string``, ``int32``, ``int64`` or ``double``. ``trim`` applies the
    Java trim before typing; ``plus_sign`` allows a leading ``+`` on integers.
    An optional field (``required=False``) is null when it does not qualify
    instead of making the line invalid.
    """

    name: str
    index: int
    kind: str = "string"
    trim: bool = True
    plus_sign: bool = True
    required: bool = True


@dataclass(frozen=True)
class Layout:
    """How a line splits (``sep``) and which fields it must carry.

    ``drop_trailing`` follows Java ``split`` (trailing empty fields removed);
    ``exact_fields`` demands an exact field count instead of a minimum.
    """

    sep: str
    fields: tuple[Field, ...]
    min_fields: int
    exact_fields: bool = False
    drop_trailing: bool = True


def _typed(raw: Column, f: Field) -> Column:
    """The typed value of one field, null when the text does not qualify."""
    x = trim_ws(raw) if f.trim else raw
    if f.kind == "string":
        return x
    if f.kind == "double":
        return to_double(x)
    return to_int(x, 32 if f.kind == "int32" else 64, f.plus_sign)


def parse_delimited(df: DataFrame, layout: Layout, value: str = "value",
                    keep: list[str] | None = None, on_error: str = "drop") -> DataFrame:
    """Parse ``value`` by ``layout``.

    ``keep`` lists input columns carried through (default: all but ``value``).
    ``on_error``: ``drop`` skips invalid lines, ``quarantine`` keeps every line with a
    boolean ``_valid`` column (typed fields null when invalid) plus the raw
    ``value``, ``fail`` raises on the first invalid line.

    The split and the typed fields are two narrow projections; the validity test
    runs inside a generator (``inline`` of a zero- or one-element array). A plain
    ``filter`` would be pushed below the projections with the split substituted
    into every field reference, evaluating it once per reference.
    """
    keep = [c for c in df.columns if c != value] if keep is None else keep
    raw = [F.col(value)] if on_error != "drop" else []
    names = [f.name for f in layout.fields]
    required = [f.name for f in layout.fields if f.required]
    splitter = split_fields if layout.drop_trailing else split_all
    parts = df.select(*keep, *raw, splitter(F.col(value), layout.sep).alias("_f"))
    typed = parts.select(*keep, *raw, F.struct(
        F.size("_f").alias("_n"),
        *[_typed(F.get(F.col("_f"), f.index), f).alias(f.name) for f in layout.fields]).alias("_t"))

    def ok(t: Column) -> Column:
        n = t["_n"]
        c = (n == layout.min_fields) if layout.exact_fields else (n >= layout.min_fields)
        for name in required:
            c = c & t[name].isNotNull()
        return F.coalesce(c, F.lit(False))

    if on_error == "drop":
        return typed.select(*keep, F.inline(F.filter(F.array("_t"), ok))).drop("_n")
    if on_error == "fail":
        checked = F.when(ok(F.col("_t")), F.col("_t")).otherwise(F.raise_error(F.concat(
            F.lit("invalid line: "), F.coalesce(F.col(value), F.lit("null")))).cast(
                typed.schema["_t"].dataType))
        return typed.select(*keep, F.inline(F.array(checked))).drop("_n")
    if on_error == "quarantine":
        flagged = typed.select(*keep, F.col(value), F.inline(F.array(
            F.struct(*[F.col("_t")[n].alias(n) for n in names], ok(F.col("_t")).alias(VALID)))))
        return flagged.select(*keep, F.col(value),
                              *[F.when(F.col(VALID), F.col(n)).alias(n) for n in names], F.col(VALID))
    raise ValueError(f"on_error must be drop, quarantine or fail, not {on_error!r}")


@dataclass
class IngestResult:
    """Typed rows and quarantined raw lines of one ingest run."""

    valid: DataFrame
    quarantine: DataFrame
    path: str


def write_ingest(flagged: DataFrame, path: str, typed: list[str],
                 raw: list[str], mode: str = "overwrite") -> IngestResult:
    """Write the output of ``parse_delimited(..., on_error="quarantine")`` in one pass.

    Every task writes its valid rows to ``path/status=valid`` and its rejects (the
    ``raw`` columns, e.g. seq and the original line) to ``path/status=quarantine``;
    the input is scanned and parsed once. Valid plus quarantined rows equal input rows.
    """
    status = F.when(F.col(VALID), F.lit("valid")).otherwise(F.lit("quarantine"))
    cols = list(dict.fromkeys(typed + raw))
    # Typed fields are already null on rejects; raw-only columns (the line itself)
    # are stored for rejects only.
    out = flagged.select(
        *[F.col(c) if c in typed else F.when(~F.col(VALID), F.col(c)).alias(c) for c in cols],
        status.alias("status"))
    out.write.mode(mode).partitionBy("status").parquet(path)
    return read_ingest(flagged.sparkSession, path, typed, raw, out.schema)


def read_ingest(spark, path: str, typed: list[str], raw: list[str], schema=None) -> IngestResult:
    """Read back what :func:`write_ingest` wrote; an empty feed leaves no file to take the
    ``schema`` from."""
    table = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    return IngestResult(
        valid=table.filter(F.col("status") == "valid").select(*typed),
        quarantine=table.filter(F.col("status") == "quarantine").select(*raw),
        path=path,
    )


# Layouts of the course platform feeds. Field positions and types per feed.
COUNT_LINE = Layout(",", (Field("course", 0), Field("n", 1, "int32")), min_fields=2)
TIMED_COUNT_LINE = Layout(",", (Field("course", 0), Field("n", 1, "int32"),
                                Field("event_ms", 2, "int64")), min_fields=3)
# Lines that carry an event time, whether or not their count is valid.
TIMED_LINE = Layout(",", (Field("course", 0), Field("n", 1, "int32", required=False),
                          Field("event_ms", 2, "int64")), min_fields=3)
TUTOR_LINE = Layout(",", (Field("handle", 0), Field("specialities", 1)), min_fields=2)
SIGNUP_LINE = Layout(",", (Field("course", 0), Field("country", 1),
                           Field("n", 2, "int32")), min_fields=3)
COURSE_LINE = Layout(",", (Field("course", 0), Field("length", 1, "double"),
                           Field("area", 2)), min_fields=3)
WORK_LINE = Layout(",", (Field("employee", 0), Field("amount", 1, "double")), min_fields=2)
LAP_LINE = Layout(" ", (Field("runner", 0, trim=False), Field("minutes", 1, "double")),
                  min_fields=2, exact_fields=True)
SPACED_PAIR_LINE = Layout(" ", (Field("name", 0), Field("amount", 1, "double")), min_fields=2)
VERTEX_LINE = Layout("|", (Field("id", 0, "int64", trim=False, plus_sign=False),
                           Field("name", 1, trim=False),
                           Field("weight", 2, "int32", trim=False, plus_sign=False)),
                     min_fields=3, drop_trailing=False)
EDGE_LINE = Layout(",", (Field("src", 0, "int64", trim=False, plus_sign=False),
                         Field("dst", 1, "int64", trim=False, plus_sign=False),
                         Field("weight", 2, "int32", trim=False, plus_sign=False)),
                   min_fields=3, drop_trailing=False)

"""Weekly dumps: reading JSON dump files and classifying staged dump records.

A staged dump record is the raw text of one JSON object of a weekly dump.
Each record is parsed once into Spark's ``variant`` type, entirely in the
JVM, and gets a status:

* ``malformed``: the text is not exactly one complete JSON object;
* ``mistyped``: a field of the dump's raw schema holds a JSON value of the
  wrong kind (text where a number, boolean or list is expected, a list or
  object where text is expected, a non-integer where a bigint is expected);
* ``landed``: everything else. Null and absent fields are fine, and fields
  outside the raw schema never change the status.

Landed records become rows of the dump's raw table with the raw schema's
types; fields outside the raw schema are kept as one JSON object column,
``extra_fields``, so the raw table keeps a stable schema while no field is
lost. Rejected records go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paperlake.schemas import DUMP_SCHEMAS, FILE_SCHEMAS

STATUSES = ("landed", "malformed", "mistyped")
EXTRA_FIELDS = "extra_fields"

# JSON allows only these four characters as white space around a value.
_JSON_OBJECT_FRAME = r"^[ \t\n\r]*\{[\s\S]*\}[ \t\n\r]*$"


def read_json_dump(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read the shards of a dump, with one JSON record per line; they are spread over tasks by their size.

    Invalid JSON fails the job (``FAILFAST``) instead of silently producing
    empty rows. Every field is kept, with its inferred type unless ``schema`` declares a list
    or a record for it: inference would sort the fields of records and take an always-empty
    list for a list of strings.
    """
    reader = spark.read.options(mode="FAILFAST")
    df = reader.json(path)
    nested = {f.name: f for f in schema or () if isinstance(f.dataType, (T.ArrayType, T.StructType))}
    fields = [nested.get(f.name, f) for f in df.schema.fields]
    return df if fields == df.schema.fields else reader.schema(T.StructType(fields)).json(path)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Give declared fields their declared types; keep every other column as read.

    Plain values are converted with ``try_cast`` (unreadable ones become
    null). A list or record whose inferred type differs is left as read: an
    always-empty list is inferred as a list of strings, which the cleaners
    accept. Declared fields the data lacks are added as nulls.
    """
    cols = []
    for field in schema.fields:
        if field.name not in df.columns:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif (df.schema[field.name].dataType != field.dataType
              and not isinstance(field.dataType, (T.ArrayType, T.StructType, T.MapType))):
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    extra = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*cols, *extra)


def _kind(v: Column) -> Column:
    """The JSON kind of a variant: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN,
    ARRAY<...>, OBJECT<...>, VOID (JSON null), or SQL null when absent."""
    return F.schema_of_variant(v)


def _is_container(kind: Column) -> Column:
    return kind.startswith("ARRAY") | kind.startswith("OBJECT")


def value_fits(v: Column, dtype: T.DataType) -> Column:
    """True when the variant ``v`` holds a JSON value of the kind ``dtype`` expects."""
    kind = _kind(v)
    missing = v.isNull() | (kind == "VOID")
    if isinstance(dtype, T.StringType):
        ok = ~_is_container(kind)
    elif isinstance(dtype, (T.LongType, T.IntegerType)):
        ok = kind == "BIGINT"
    elif isinstance(dtype, T.BooleanType):
        ok = kind == "BOOLEAN"
    elif isinstance(dtype, T.ArrayType):
        elements = F.try_variant_get(v, "$", "array<variant>")
        ok = kind.startswith("ARRAY") & F.forall(
            elements, lambda e: value_fits(e, dtype.elementType))
    elif isinstance(dtype, T.StructType):
        ok = kind.startswith("OBJECT")
        for field in dtype.fields:
            ok = ok & value_fits(F.try_variant_get(v, f"$.{field.name}", "variant"),
                                 field.dataType)
    else:
        raise TypeError(f"no JSON kind rule for {dtype.simpleString()}")
    return missing | ok


def mistyped_fields(record: Column, schema: T.StructType) -> Column:
    """Names of the raw-schema fields whose value has the wrong kind."""
    checks = [F.when(~value_fits(F.try_variant_get(record, f"$.{f.name}", "variant"), f.dataType),
                     F.lit(f.name)) for f in schema.fields]
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def parse_record(body: Column) -> Column:
    """The record as a variant, or null when the text is not exactly one complete JSON object.

    The text is parsed as the first element of a two-element array whose second
    element is a seal, the 64-bit hash of the text itself. Spark's parser stops
    after the first complete value, so text that ends the array early (as in
    ``{..}] x [{..}``) leaves the seal unread; objects back to back no longer
    parse; and anything after the object shows up as extra elements. Only text
    holding one object alone yields the array ``[object, seal]``; forging that
    would take text that contains its own hash.
    """
    seal = F.xxhash64(body)
    wrapped = F.try_parse_json(F.concat(F.lit("["), body, F.lit(","), seal.cast("string"),
                                        F.lit("]")))
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    sealed = ((F.try_variant_get(wrapped, "$[1]", "bigint") == seal)
              & F.try_variant_get(wrapped, "$[2]", "variant").isNull())
    framed = body.rlike(_JSON_OBJECT_FRAME)
    return F.when(framed & sealed & _kind(first).startswith("OBJECT"), first)


def classify_records(records: DataFrame, schemas: dict[str, T.StructType] = DUMP_SCHEMAS) -> DataFrame:
    """Add ``record`` (variant), ``status`` and ``reason`` to staged records of the dumps in ``schemas``.

    The record is produced by a one-element ``explode``: filters on the status
    (which reads the record once per schema field) then stay above it instead
    of being pushed below with the parse inlined into every field check, so
    each body is parsed once.
    """
    parsed = records.select("*", F.explode(F.array(parse_record(F.col("body")))).alias("record"))
    bad = F.lit(None).cast("array<string>")
    for dump, schema in schemas.items():
        bad = F.when(F.col("dump") == dump, mistyped_fields(F.col("record"), schema)).otherwise(bad)
    known_dump = F.coalesce(F.col("dump").isin(*schemas), F.lit(False))
    status = (F.when(F.col("record").isNull(), F.lit("malformed"))
              .when(~known_dump, F.lit("mistyped"))
              .when(F.array_size(bad) > 0, F.lit("mistyped"))
              .otherwise(F.lit("landed")))
    reason = (F.when(F.col("record").isNull(), F.lit("not one complete JSON object"))
              .when(~known_dump, F.lit("unknown dump"))
              .when(F.array_size(bad) > 0,
                    F.concat(F.lit("wrong kind: "), F.array_join(bad, ", "))))
    return parsed.withColumn("status", status).withColumn("reason", reason)


def land_records(classified: DataFrame, dump: str) -> DataFrame:
    """Typed raw rows of one dump's landed records, unknown fields kept as JSON."""
    schema = FILE_SCHEMAS[dump]
    rec = F.col("record")
    typed = [F.try_variant_get(rec, f"$.{f.name}", f.dataType.simpleString()).alias(f.name)
             for f in schema.fields]
    fields = F.try_variant_get(rec, "$", "map<string,variant>")
    extra = F.map_filter(fields, lambda k, v: ~k.isin(*schema.fieldNames()))
    extra_json = F.when(F.cardinality(extra) > 0, F.to_json(extra))
    return (classified.where((F.col("dump") == dump) & (F.col("status") == "landed"))
            .select(*typed, extra_json.alias(EXTRA_FIELDS)))


def for_staging(classified: DataFrame) -> DataFrame:
    """Classified records as staged between steps: the text is kept only for rejects.

    Landed records travel as their parsed variant alone; only quarantined
    records need their original text, so staging stores it once for them.
    """
    return classified.withColumn("body", F.when(F.col("status") != "landed", F.col("body")))


def quarantine_records(classified: DataFrame) -> DataFrame:
    """Rejected records with their reason and original text."""
    return (classified.where(F.col("status") != "landed")
            .select("record_id", "dump", "dumped_at", "arrived_at", "status", "reason", "body"))


def record_statuses(classified: DataFrame) -> DataFrame:
    return classified.select("record_id", "dump", "dumped_at", "status")


def record_field(dump_record: Column, field: str, dtype: str = "string") -> Column:
    """One field of a parsed record, cast to ``dtype`` (null when absent or not castable)."""
    return F.try_variant_get(dump_record, f"$.{field}", dtype)


# DuckDB restatement of the record status rules over the staged records
# (``json_type`` gives each value's JSON kind), used as a test oracle.
def _text_ok_sql(field: str) -> str:
    return f"coalesce(json_type(body, '$.{field}') NOT IN ('ARRAY', 'OBJECT'), true)"


def _kind_in_sql(field: str, kinds: str) -> str:
    return f"coalesce(json_type(body, '$.{field}') IN ({kinds}), true)"


_LIST_KINDS = "'ARRAY', 'NULL'"


def _text_list_ok_sql(field: str) -> str:
    return (f"({_kind_in_sql(field, _LIST_KINDS)}"
            f" AND NOT coalesce(list_has_any(json_type(body, '$.{field}[*]'), "
            "['ARRAY', 'OBJECT']), false))")


def _kinds_ok_sql(schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        t = f.dataType
        if isinstance(t, T.StringType):
            parts.append(_text_ok_sql(f.name))
        elif isinstance(t, T.BooleanType):
            parts.append(_kind_in_sql(f.name, "'BOOLEAN', 'NULL'"))
        elif isinstance(t, T.LongType):
            parts.append(_kind_in_sql(f.name, "'BIGINT', 'UBIGINT', 'NULL'"))
        elif isinstance(t, T.ArrayType) and isinstance(t.elementType, T.StringType):
            parts.append(_text_list_ok_sql(f.name))
        else:
            parts.append(
                f"({_kind_in_sql(f.name, _LIST_KINDS)}"
                f" AND coalesce(list_has_all(['OBJECT', 'NULL'], json_type(body, '$.{f.name}[*]')), true)"
                f" AND NOT coalesce(list_has_any(json_type(body, '$.{f.name}[*].task'), "
                "['ARRAY', 'OBJECT']), false))")
    return " AND ".join(parts)


RECORD_STATUS_SQL = (
    "SELECT record_id, dump, dumped_at, arrived_at, body, CASE "
    "WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed' "
    + "".join(f"WHEN dump = '{d}' AND NOT ({_kinds_ok_sql(s)}) THEN 'mistyped' "
              for d, s in DUMP_SCHEMAS.items())
    + "WHEN coalesce(dump NOT IN (" + ", ".join(f"'{d}'" for d in DUMP_SCHEMAS) + "), true) THEN 'mistyped' "
    "ELSE 'landed' END AS status FROM dump_records")

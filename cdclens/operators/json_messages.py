"""JSON change messages: parsing to text fields, rejects, inner documents.

Payloads are decoded as UTF-8 with replacement, then parsed once with
``from_json`` against an explicit schema whose leaves are all strings: a
string member comes back as is, a number or boolean as its JSON text, and a
missing or JSON-null member as null.  A corrupt-record column marks text that
is not one JSON object (cut off, an array, a bare value).  Inner documents
that may arrive either as an object or as a JSON string are read as VARIANT,
which keeps the difference visible.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdclens.functions.text import utf8_text

CORRUPT = "_corrupt_record"

# Reject reasons shared by the JSON jobs.
NULL_PAYLOAD = "null_payload"
EMPTY_PAYLOAD = "empty_payload"
MALFORMED = "malformed"


def text_schema(fields: Iterable[str], variants: Iterable[str] = ()) -> T.StructType:
    """All-string struct for ``fields``, VARIANT members for ``variants``,
    plus the corrupt-record marker."""
    return T.StructType(
        [T.StructField(f, T.StringType()) for f in fields]
        + [T.StructField(v, T.VariantType()) for v in variants]
        + [T.StructField(CORRUPT, T.StringType())])


def parse_object(text: Column, schema: T.StructType) -> Column:
    """Parse ``text`` as a JSON object into ``schema`` (strict JSON: no
    single quotes, no NaN or Infinity).

    Null or blank text gives a null struct; text that does not start with a
    well-formed JSON object sets the corrupt-record member.  The parser stops
    after the first value, so ``is_object`` also checks what follows it.
    """
    return F.from_json(text, schema, {"columnNameOfCorruptRecord": CORRUPT, "mode": "PERMISSIVE",
                                      "allowSingleQuotes": "false",
                                      "allowNonNumericNumbers": "false"})


def only_one_value(text: Column) -> Column:
    """True when ``text`` holds one JSON value ending in ``}`` and nothing
    after it but white space.

    Spark's JSON readers ignore whatever follows the first value.  Wrapped
    as ``[text,0]``, text with anything after its first value fails to
    parse or gives an array whose length is not 2; the one escape, trailing
    text that itself closes the array (``,0]``), cannot also end in ``}``.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(",0]"))
    return (text.rlike("\\}[ \\t\\r\\n]*$")
            & F.coalesce(F.json_array_length(wrapped) == 2, F.lit(False)))


def is_object(parsed: Column, text: Column) -> Column:
    """True when ``text`` is exactly one well-formed JSON object, parsed
    into ``parsed``."""
    return parsed.isNotNull() & parsed[CORRUPT].isNull() & only_one_value(text)


def is_blank(text: Column) -> Column:
    """True for empty or white-space-only text."""
    return text.rlike("^\\s*$")


def reject_reason(payload: Column, text: Column, parsed: Column) -> Column:
    """``null_payload``, ``empty_payload`` (empty or white space),
    ``malformed`` (not exactly one JSON object), or null when readable."""
    return (F.when(payload.isNull(), F.lit(NULL_PAYLOAD))
            .when(is_blank(text), F.lit(EMPTY_PAYLOAD))
            .when(~is_object(parsed, text), F.lit(MALFORMED)))


NUMBER = (r'\G((?:[^"\-0-9]|"(?:[^"\\]|\\.)*+")*+)'
          r'(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?)(?=[\s,}\]])')
"""A JSON number and all before it since the last one, strings passed over whole."""


def numbers_as_text(text: Column) -> Column:
    """JSON text with its numbers as strings, which keeps them as written.

    Parsing a number into text gives another form of it (``1.50`` becomes
    ``1.5``, ``1e2`` becomes ``100.0``).  Text without fractions or exponents stays
    as it is, and so does what follows a malformed number.
    """
    return F.when(text.rlike("[0-9][.eE][-+0-9]"), F.regexp_replace(text, NUMBER, '$1"$2"')).otherwise(text)


def allow_repeated_members(spark: SparkSession) -> None:
    """Read objects that repeat a member into VARIANT, with its last value; by default Spark rejects them."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_payload(payload: Column, fields: Iterable[str], variants: Iterable[str] = ()) -> Column:
    """Decode a binary payload as UTF-8 (with replacement) and parse it."""
    return parse_object(utf8_text(payload), text_schema(fields, variants))


def unwrap(df: DataFrame, doc: str, fields: Iterable[str]) -> DataFrame:
    """Unwrap the VARIANT column ``doc``: an inner document given either as
    an object or as a JSON string.

    Adds ``inner_form`` (``object``, ``string`` for a string that parses as
    one JSON object, ``missing`` when absent or JSON null, ``invalid``
    otherwise), ``doc_text`` (the document's JSON text: an object rendered,
    a string member unchanged) and ``inner`` (the text parsed into
    ``fields``, all strings); the last two are null unless the form is
    ``object`` or ``string``.  Each step is its own column, so the JSON is
    rendered and parsed once per row.
    """
    d = F.col(doc)
    rendered = df.withColumn("_json", F.to_json(d))
    first = F.substring(F.col("_json"), 1, 1)
    kind = (F.when(d.isNull() | F.is_variant_null(d), F.lit("missing"))
            .when(first == "{", F.lit("object"))
            .when(first == '"', F.lit("string"))
            .otherwise(F.lit("other")))
    typed = rendered.withColumn("_kind", kind)
    text = (F.when(F.col("_kind") == "object", F.col("_json"))
            .when(F.col("_kind") == "string", F.try_variant_get(d, "$", "string")))
    parsed = (typed.withColumn("_text", text)
              .withColumn("_inner", parse_object(F.col("_text"), text_schema(fields))))
    form = (F.when(F.col("_kind") == "missing", F.lit("missing"))
            .when(F.col("_kind") == "object", F.lit("object"))
            .when((F.col("_kind") == "string") & is_object(F.col("_inner"), F.col("_text")),
                  F.lit("string"))
            .otherwise(F.lit("invalid")))
    formed = parsed.withColumn("inner_form", form)
    ok = F.col("inner_form").isin("object", "string")
    return (formed.withColumn("doc_text", F.when(ok, F.col("_text")))
            .withColumn("inner", F.when(ok, F.col("_inner")))
            .drop("_json", "_kind", "_text", "_inner"))


def keep_rows(df: DataFrame, flag: Column) -> DataFrame:
    """The rows of ``df`` where ``flag`` is true, selected above the
    projections that computed ``df``.

    A plain filter on parsed columns is pushed below those projections and
    rewritten in terms of their expressions, which parses each payload once
    per reference in the condition.  Exploding a zero- or one-element array
    keeps the selection where it is, so every payload is parsed once.
    Every column of ``df`` is carried, so narrow ``df`` first.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.explode(F.when(flag, F.array(row))).alias("_kept")).select("_kept.*")

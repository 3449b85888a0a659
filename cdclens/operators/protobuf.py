"""Proto3 decoding of change-log payloads on executors, in Arrow batches.

Spark's ``from_protobuf`` needs the spark-protobuf package; this module gives
the same result with ``mapInArrow`` and the ``protobuf`` runtime, one Arrow
batch at a time on each executor.  The descriptor is built here from the
field table below, never from generated code.

Each message is parsed with proto3 ``string`` fields, so the parser checks
UTF-8 itself (every occurrence, nested column names included).  Only a
payload that fails is parsed again with the string fields declared as
bytes: if that succeeds the payload was well-formed with *invalid UTF-8*,
otherwise it is *malformed* (truncated, bad tag, bad length, bad wire
type).

The module imports nothing from this package, so its functions ship to
Python workers by value and workers need not have the package installed.
"""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Field tables of the upstream change-message schema: (number, name, type).
# "Column*" marks a repeated Column message.
COLUMN_FIELDS = [
    (1, "index", "int32"),
    (2, "name", "string"),
    (3, "old_have", "bool"),
    (4, "new_have", "bool"),
    (5, "old_null", "bool"),
    (6, "new_null", "bool"),
    (7, "old_value", "bytes"),
    (8, "new_value", "bytes"),
]
RECORD_FIELDS = [
    (1, "version", "int32"),
    (2, "extract", "int32"),
    (3, "source", "string"),
    (4, "source_type", "int32"),
    (5, "csn", "string"),
    (6, "xid", "string"),
    (7, "begin_trans_trail_seq", "uint32"),
    (8, "begin_trans_trail_rba", "int32"),
    (9, "trail_seq", "uint32"),
    (10, "trail_rba", "int32"),
    (11, "trans_seq", "int32"),
    (12, "trans_flag", "int32"),
    (13, "operation_type", "int32"),
    (14, "operation_time", "string"),
    (15, "table_name", "string"),
    (16, "key_column", "Column*"),
    (17, "column", "Column*"),
]
KEY_FIELDS = [
    (1, "value_format", "int32"),
    (2, "source", "string"),
    (3, "version", "int32"),
    (4, "trail_seq", "uint32"),
    (5, "trail_rba", "int32"),
    (6, "csn", "string"),
    (7, "operation_time", "string"),
]
CHECKPOINT_FIELDS = [
    (1, "extract", "int32"),
    (2, "source", "string"),
    (3, "begin_trans_trail_seq", "uint32"),
    (4, "begin_trans_trail_rba", "int32"),
    (5, "checkpoint_time", "string"),
]
MESSAGES = {
    "Column": COLUMN_FIELDS,
    "Record": RECORD_FIELDS,
    "Key": KEY_FIELDS,
    "CheckPoint": CHECKPOINT_FIELDS,
}

# Reject reasons.
NULL_PAYLOAD = "null_payload"
MALFORMED = "malformed"
INVALID_UTF8 = "invalid_utf8"

_SPARK_TYPES = {
    "int32": T.IntegerType(),
    "uint32": T.LongType(),
    "bool": T.BooleanType(),
    "string": T.StringType(),
    "bytes": T.BinaryType(),
}
_ARROW_TYPES = {
    "int32": pa.int32(),
    "uint32": pa.int64(),
    "bool": pa.bool_(),
    "string": pa.string(),
    "bytes": pa.binary(),
}

COLUMN_STRUCT = T.StructType([T.StructField(n, _SPARK_TYPES[t]) for _, n, t in COLUMN_FIELDS])
_COLUMN_ARROW = pa.struct([(n, _ARROW_TYPES[t]) for _, n, t in COLUMN_FIELDS])


def field_type(kind: str) -> T.DataType:
    """Spark type of a field kind of the field tables."""
    return T.ArrayType(COLUMN_STRUCT) if kind == "Column*" else _SPARK_TYPES[kind]


def _classes(strict: bool = True) -> dict:
    """Message classes built from the field tables; with ``strict`` string
    fields are proto3 strings (UTF-8 checked while parsing), else bytes.

    Built once per call (a decoding task builds them once per partition);
    nothing is cached at module level, because the module ships to workers
    by value and a cache would travel with it.
    """
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    package = "cdclens.changes" if strict else "cdclens.changes_raw"
    fdp = descriptor_pb2.FileDescriptorProto(
        name=f"{package.replace('.', '_')}.proto", package=package, syntax="proto3")
    scalar = {
        "int32": descriptor_pb2.FieldDescriptorProto.TYPE_INT32,
        "uint32": descriptor_pb2.FieldDescriptorProto.TYPE_UINT32,
        "bool": descriptor_pb2.FieldDescriptorProto.TYPE_BOOL,
        "string": (descriptor_pb2.FieldDescriptorProto.TYPE_STRING if strict
                   else descriptor_pb2.FieldDescriptorProto.TYPE_BYTES),
        "bytes": descriptor_pb2.FieldDescriptorProto.TYPE_BYTES,
    }
    for name, fields in MESSAGES.items():
        msg = fdp.message_type.add(name=name)
        for number, fname, kind in fields:
            f = msg.field.add(name=fname, number=number)
            if kind == "Column*":
                f.type = descriptor_pb2.FieldDescriptorProto.TYPE_MESSAGE
                f.type_name = f".{package}.Column"
                f.label = descriptor_pb2.FieldDescriptorProto.LABEL_REPEATED
            else:
                f.type = scalar[kind]
                f.label = descriptor_pb2.FieldDescriptorProto.LABEL_OPTIONAL
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return {name: message_factory.GetMessageClass(pool.FindMessageTypeByName(f"{package}.{name}"))
            for name in MESSAGES}


def _parse(strict: type, loose: type, data: bytes | None) -> tuple:
    """Parse ``data`` into a new message: (reject reason or None, message or None).

    A message keeps the memory of all that was ever parsed into it, so none is
    used twice.
    """
    if data is None:
        return NULL_PAYLOAD, None
    try:
        return None, strict.FromString(data)
    except Exception:
        pass
    try:
        loose.FromString(data)
        return INVALID_UTF8, None
    except Exception:
        return MALFORMED, None


class _Columns:
    """Column-wise builder of a list<struct Column> Arrow array.

    One ``attrgetter`` call reads all fields of a column; the rows are
    transposed into Arrow children once per batch.
    """

    _get = operator.attrgetter(*[n for _, n, _ in COLUMN_FIELDS])

    def __init__(self):
        self.offsets = [0]
        self.valid = []
        self.rows = []

    def add(self, cols) -> None:
        self.rows.extend(map(self._get, cols))
        self.offsets.append(len(self.rows))
        self.valid.append(True)

    def add_null(self) -> None:
        self.offsets.append(self.offsets[-1])
        self.valid.append(False)

    def array(self) -> pa.Array:
        columns = list(zip(*self.rows)) if self.rows else [()] * len(COLUMN_FIELDS)
        children = []
        for (_, n, k), values in zip(COLUMN_FIELDS, columns):
            children.append(pa.array(values, type=_ARROW_TYPES[k]))
        values = pa.StructArray.from_arrays(children, fields=list(_COLUMN_ARROW))
        mask = pa.array([not v for v in self.valid], type=pa.bool_())
        return pa.ListArray.from_arrays(pa.array(self.offsets, type=pa.int32()), values, mask=mask)


def decode_one(message: str, data: bytes | None, classes: tuple[dict, dict] | None = None):
    """Decode one payload: (reject_reason or None, parsed message or None).
    ``classes`` is a (strict, loose) pair from ``_classes``, built if absent."""
    strict, loose = classes or (_classes(True), _classes(False))
    return _parse(strict[message], loose[message], data)


def _decode_batches(batches: Iterator[pa.RecordBatch], message: str, source: str,
                    keep: list[str], wanted: list[tuple[str, str]]) -> Iterator[pa.RecordBatch]:
    scalars = [(n, k) for n, k in wanted if k != "Column*"]
    lists = [n for n, k in wanted if k == "Column*"]
    names = keep + ["reject_reason"] + [n for n, _ in wanted]
    # One getter call reads every wanted scalar of a record as a tuple.
    read_scalars = operator.attrgetter(*[n for n, _ in scalars]) if scalars else None
    single = len(scalars) == 1
    strict, loose = _classes(True)[message], _classes(False)[message]
    for batch in batches:
        reasons = []
        rows = []
        columns = {n: _Columns() for n in lists}
        for data in batch.column(source).to_pylist():
            reason, msg = _parse(strict, loose, data)
            reasons.append(reason)
            if reason is None:
                if read_scalars is not None:
                    got = read_scalars(msg)
                    rows.append((got,) if single else got)
                for n in lists:
                    columns[n].add(getattr(msg, n))
            else:
                rows.append(None)
                for n in lists:
                    columns[n].add_null()
        arrays = [batch.column(k) for k in keep]
        arrays.append(pa.array(reasons, type=pa.string()))
        by_name = {n: pa.array([None if r is None else r[i] for r in rows], type=_ARROW_TYPES[k])
                   for i, (n, k) in enumerate(scalars)}
        for n, k in wanted:
            arrays.append(columns[n].array() if k == "Column*" else by_name[n])
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def decode(df: DataFrame, message: str, source: str = "value",
           keep: list[str] | None = None, fields: list[str] | None = None) -> DataFrame:
    """Decode column ``source`` of ``df`` as proto3 ``message``.

    Returns the ``keep`` columns, ``reject_reason`` (null when decoded, else
    ``null_payload``, ``malformed`` or ``invalid_utf8``) and the decoded
    ``fields`` (all fields by default; null on rejected rows).  Absent fields
    take proto3 defaults, unknown fields are ignored, a repeated scalar keeps
    its last value and repeated messages keep wire order.

    Only ``keep`` and ``source`` cross into Python, so select narrowly and
    filter before calling: Spark cannot push filters through this operator.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    keep = list(keep or [])
    table = {n: k for _, n, k in MESSAGES[message]}
    fields = list(fields) if fields is not None else list(table)
    wanted = [(n, table[n]) for n in fields]
    in_schema = {f.name: f for f in df.schema.fields}
    out = T.StructType(
        [in_schema[k] for k in keep]
        + [T.StructField("reject_reason", T.StringType())]
        + [T.StructField(n, field_type(k)) for n, k in wanted])
    narrow = df.select(*dict.fromkeys(keep + [source]))

    def run(batches):
        return _decode_batches(batches, message, source, keep, wanted)

    return narrow.mapInArrow(run, out)

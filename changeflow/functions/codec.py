"""Protobuf codec for change envelopes as Spark column functions.

Spark's own ``from_protobuf`` needs the spark-protobuf package on the classpath. Where it is
missing, decoding and encoding run as Arrow-batched UDFs over ``google.protobuf``: Spark ships
whole Arrow record batches of the value column to the Python worker, which parses each value
with the compiled (upb) runtime and returns an Arrow struct array. Everything around the codec
(framing, flattening, JSON rendering, aggregation) stays in JVM expressions.

The message classes are built inside each worker from a descriptor assembled from the field
tables in :mod:`changeflow.schemas`, so no generated code or descriptor file has to be shipped.
This module is pickled by value, so workers do not need the package on their path.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from changeflow import schemas as S

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Registry frame: magic byte 00, 4-byte big-endian schema id, then the message-index list.
FRAME_MAGIC = b"\x00"
# Message-index list of the envelope: count 1, index 2 (third message), both zigzag varints.
ENVELOPE_INDEX_LIST = b"\x02\x04"

_PROTO_SCALARS = {"string": 9, "int64": 3, "int32": 5, "double": 1, "bool": 8}  # FieldDescriptorProto.Type
_MESSAGE_FIELDS = {
    S.SOURCE_MESSAGE: S.SOURCE_FIELDS,
    S.IMAGE_MESSAGE: S.IMAGE_FIELDS,
    S.ENVELOPE_MESSAGE: S.ENVELOPE_FIELDS,
}
_SUBMESSAGES = ("before", "after", "source")
# Plain copies of the schema constants, so functions shipped to workers carry no module refs.
_PACKAGE = S.PROTO_PACKAGE
_MESSAGE_ORDER = list(S.MESSAGE_ORDER)
_ENVELOPE_FULL_NAME = S.ENVELOPE_FULL_NAME
_ENVELOPE_FIELDS = list(S.ENVELOPE_FIELDS)


def descriptor_set_bytes() -> bytes:
    """Serialized ``FileDescriptorSet`` of the change-event schema (usable with ``from_protobuf``)."""
    from google.protobuf import descriptor_pb2

    fdp = descriptor_pb2.FileDescriptorProto(name="changeflow_cdc.proto", package=_PACKAGE, syntax="proto3")
    for message in _MESSAGE_ORDER:
        mp = fdp.message_type.add(name=message)
        for number, name, ftype in _MESSAGE_FIELDS[message]:
            f = mp.field.add(name=name, number=number, label=1)
            if ftype in _PROTO_SCALARS:
                f.type = _PROTO_SCALARS[ftype]
            else:
                f.type = 11  # message
                f.type_name = f".{_PACKAGE}.{ftype}"
    return descriptor_pb2.FileDescriptorSet(file=[fdp]).SerializeToString()


def envelope_class():
    """The envelope message class, registered once per Python process in the default pool."""
    from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

    pool = descriptor_pool.Default()
    try:
        desc = pool.FindMessageTypeByName(_ENVELOPE_FULL_NAME)
    except KeyError:
        fds = descriptor_pb2.FileDescriptorSet.FromString(descriptor_set_bytes())
        pool.Add(fds.file[0])
        desc = pool.FindMessageTypeByName(_ENVELOPE_FULL_NAME)
    return message_factory.GetMessageClass(desc)


def _read_varint(buf: bytes, pos: int) -> tuple[int, int] | None:
    result = shift = 0
    while pos < len(buf):
        b = buf[pos]
        pos += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, pos
        shift += 7
        if shift > 63:
            return None
    return None


def _zigzag(n: int) -> int:
    return (n >> 1) ^ -(n & 1)


def split_frame(value: bytes) -> tuple[bool, int | None, list[int] | None, int | None]:
    """Split a registry-framed value: (framed, schema id, message indexes, payload start).

    A value is framed when its first byte is 00. Framed values too short for the header, or with
    a message index beyond 32 bits, give NULL schema id, indexes and payload start.
    """
    if not value or value[0] != 0:
        return False, None, None, 0
    if len(value) < 5:
        return True, None, None, None
    schema_id = int.from_bytes(value[1:5], "big")
    head = _read_varint(value, 5)
    if head is None:
        return True, None, None, None
    count, pos = head
    count = _zigzag(count)
    if count < 0:
        return True, None, None, None
    indexes = []
    for _ in range(count):
        item = _read_varint(value, pos)
        if item is None:
            return True, None, None, None
        idx, pos = item
        indexes.append(_zigzag(idx))
        if not -(1 << 31) <= indexes[-1] < 1 << 31:
            return True, None, None, None
    return True, schema_id, indexes, pos


def _arrow_field(name: str, ftype: str) -> pa.Field:
    scalar = {"string": pa.string(), "int64": pa.int64(), "int32": pa.int32(), "double": pa.float64(), "bool": pa.bool_()}
    if ftype in scalar:
        return pa.field(name, scalar[ftype])
    return pa.field(name, pa.struct([_arrow_field(n, t) for _, n, t in _MESSAGE_FIELDS[ftype]]))


def decoded_arrow_type() -> pa.DataType:
    return pa.struct([pa.field("decoded", pa.bool_())] + [_arrow_field(n, t) for _, n, t in _ENVELOPE_FIELDS])


def decode_batch(values: list) -> pa.StructArray:
    """Decode a list of (possibly framed) values into an Arrow struct array of ``DECODED_TYPE``.

    Built column by column from the fields present on the wire: proto3 leaves zero values
    (0, false, "") off the wire, so they come out NULL, as the change table expects.
    """
    from google.protobuf.message import DecodeError

    cls = envelope_class()
    n = len(values)
    decoded: list = [None] * n
    top = {name: [None] * n for _, name, ftype in _ENVELOPE_FIELDS if ftype in _PROTO_SCALARS}
    subs = {
        name: ([True] * n, {f: [None] * n for _, f, _ in _MESSAGE_FIELDS[ftype]})
        for _, name, ftype in _ENVELOPE_FIELDS
        if ftype not in _PROTO_SCALARS
    }
    # Field descriptor -> output column (or (absent mask, columns) for sub-messages); looking
    # columns up by descriptor object avoids per-field name lookups in the hot loop.
    by_descriptor: dict = {}
    env_desc = cls.DESCRIPTOR
    for fd in env_desc.fields:
        if fd.name in top:
            by_descriptor[fd] = top[fd.name]
        else:
            absent, cols = subs[fd.name]
            # before and after share one message type, so each keeps its own descriptor map
            by_descriptor[fd] = (absent, {sfd: cols[sfd.name] for sfd in fd.message_type.fields})
    for i, value in enumerate(values):
        if value is None:
            continue
        framed, _, _, start = split_frame(value)
        if start is None:
            decoded[i] = False
            continue
        msg = cls()
        try:
            msg.ParseFromString(value[start:] if framed else value)
        except (DecodeError, ValueError, RuntimeError):
            decoded[i] = False
            continue
        decoded[i] = True
        for fd, v in msg.ListFields():
            target = by_descriptor[fd]
            if target.__class__ is list:
                target[i] = v
            else:
                absent, sub_cols = target
                absent[i] = False
                for sfd, sv in v.ListFields():
                    sub_cols[sfd][i] = sv
    arrow_type = decoded_arrow_type()
    children = [pa.array(decoded, type=pa.bool_())]
    for field in list(arrow_type)[1:]:
        if field.name in top:
            children.append(pa.array(top[field.name], type=field.type))
        else:
            absent, cols = subs[field.name]
            sub_children = [pa.array(cols[f.name], type=f.type) for f in field.type]
            children.append(pa.StructArray.from_arrays(sub_children, fields=list(field.type), mask=pa.array(absent)))
    mask = pa.array([v is None for v in values])
    return pa.StructArray.from_arrays(children, fields=list(arrow_type), mask=mask)


def decode_values(values: list) -> list:
    """Decode values into plain Python rows (None for a null value), dropping NULL members."""
    rows = decode_batch(values).to_pylist()
    out = []
    for row in rows:
        if row is None:
            out.append(None)
            continue
        clean = {}
        for k, v in row.items():
            if isinstance(v, dict):
                clean[k] = {a: b for a, b in v.items() if b is not None}
            elif v is not None:
                clean[k] = v
        out.append(clean)
    return out


def encode_rows(rows: list) -> list:
    """Canonical proto3 encoding of envelope dicts (None stays None)."""
    cls = envelope_class()
    out = []
    for row in rows:
        if row is None:
            out.append(None)
            continue
        msg = cls()
        for name, v in row.items():
            if v is None:
                continue
            if name in _SUBMESSAGES:
                sub = getattr(msg, name)
                sub.SetInParent()
                for k, x in v.items():
                    if x is not None:
                        setattr(sub, k, x)
            else:
                setattr(msg, name, v)
        out.append(msg.SerializeToString(deterministic=True))
    return out


@arrow_udf(S.DECODED_TYPE)
def _decode_udf(values: pa.Array) -> pa.Array:
    return decode_batch(values.to_pylist())


@arrow_udf(T.BinaryType())
def _encode_udf(envelopes: pa.Array) -> pa.Array:
    return pa.array(encode_rows(envelopes.to_pylist()), type=pa.binary())


def decode_envelope(value: Column | str) -> Column:
    """Decoded envelope struct (``DECODED_TYPE``) of a possibly registry-framed value.

    ``decoded`` is NULL for a null value (tombstone), false for a value that does not parse.
    Proto3 zero values are absent on the wire and come out NULL.
    """
    return _decode_udf(F.col(value) if isinstance(value, str) else value)


def encode_envelope(envelope: Column | str) -> Column:
    """Canonical plain (unframed) protobuf bytes of an envelope struct column."""
    return _encode_udf(F.col(envelope) if isinstance(envelope, str) else envelope)


# Header bytes read first; only longer index lists need another look at the whole value.
SHORT_HEADER = 12


def _index_list(value: Column, most: Column) -> Column:
    """Fold over the bytes after the schema id, ``most`` at most: ``left`` counts the varints still to
    come (-1 before their number is known), ``stop`` the bytes read. ``bad`` marks numbers that no header holds."""
    state = F.struct(
        F.lit(-1).cast("bigint").alias("left"), F.lit(0).cast("bigint").alias("number"), F.lit(0).alias("shift"),
        F.array().cast("array<int>").alias("indexes"), F.lit(0).alias("stop"), F.lit(False).alias("bad"),
    )

    def read(s: Column, i: Column) -> Column:
        byte = F.conv(F.hex(F.substring(value, i + 5, F.lit(1))), 16, 10).cast("bigint")
        low = byte.bitwiseAND(F.lit(127))
        # Only bits of the first five bytes fit 32-bit numbers and lists of any real length.
        number = F.when(s["shift"] < 35, s["number"] + low * F.pow(F.lit(2.0), s["shift"]).cast("bigint")).otherwise(s["number"])
        bad = (s["shift"] >= 35) & (low > 0)
        more = byte > 127
        half = F.floor(number / 2)
        signed = F.when(number % 2 == 0, half).otherwise(-half - 1)
        counting = s["left"] < 0
        wrong = bad | (more & (s["shift"] >= 63)) | (~more & F.when(counting, signed < 0).otherwise(~signed.between(-(1 << 31), (1 << 31) - 1)))
        after = F.struct(
            F.when(more, s["left"]).when(counting, signed).otherwise(s["left"] - 1).alias("left"),
            F.when(more, number).otherwise(F.lit(0)).cast("bigint").alias("number"),
            F.when(more, s["shift"] + 7).otherwise(F.lit(0)).alias("shift"),
            F.when(more | counting | wrong, s["indexes"]).otherwise(F.array_append(s["indexes"], signed.cast("int"))).alias("indexes"),
            i.alias("stop"),
            wrong.alias("bad"),
        )
        return F.when(s["bad"] | (s["left"] == 0), s).otherwise(after)

    length = F.least(most, F.octet_length(value) - 5)
    return F.aggregate(F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>")), state, read)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def frame_header(value: Column | str) -> Column:
    """Registry frame header of a value: framed flag, schema id, message indexes, payload start.

    Framed values too short for their header, or with a message index beyond 32 bits, have only the flag."""
    v = F.col(value) if isinstance(value, str) else value

    def whole_list(short: Column) -> Column:
        unread = (short["left"] != 0) & ~short["bad"] & (F.octet_length(v) > 5 + SHORT_HEADER)
        return F.when(unread, _index_list(v, F.octet_length(v))).otherwise(short)

    def header(read: Column) -> Column:
        whole = (read["left"] == 0) & ~read["bad"]
        return F.struct(
            F.lit(True).alias("framed"),
            F.when(whole, frame_schema_id(v)).alias("schema_id"),
            F.when(whole, read["indexes"]).alias("message_indexes"),
            F.when(whole, read["stop"] + 5).alias("payload_start"),
        )

    plain = F.struct(
        F.lit(False).alias("framed"), F.lit(None).cast("bigint").alias("schema_id"),
        F.lit(None).cast("array<int>").alias("message_indexes"), F.lit(0).alias("payload_start"),
    )
    framed = _once(_once(_index_list(v, F.lit(SHORT_HEADER)), whole_list), header)
    return F.when(is_framed(v), framed).when(v.isNotNull(), plain)


def is_framed(value: Column | str) -> Column:
    """True when the value starts with the registry magic byte 00 (JVM-side)."""
    v = F.col(value) if isinstance(value, str) else value
    return F.substring(v, 1, 1) == F.lit(FRAME_MAGIC)


def frame_schema_id(value: Column | str) -> Column:
    """Schema id (bytes 2-5, big-endian) of a framed value at least 5 bytes long, else NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(is_framed(v) & (F.octet_length(v) >= 5), F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint"))


def frame(value: Column | str, schema_id: int = 1) -> Column:
    """Prefix plain payloads with the registry header naming ``schema_id`` and the envelope index."""
    v = F.col(value) if isinstance(value, str) else value
    header = FRAME_MAGIC + int(schema_id).to_bytes(4, "big") + ENVELOPE_INDEX_LIST
    return F.concat(F.lit(header), v)

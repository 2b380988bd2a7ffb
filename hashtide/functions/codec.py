"""Framed Avro messages: ``00``, a 4-byte big-endian schema id, one Avro datum.

The datum is the record ``(dt long, id long, text string, hashtags
array<string>)`` in field order. Longs are zigzag varints, strings are a
byte length then UTF-8, and an array is a series of blocks (a count, then
that many items; a negative count is followed by the block's byte size)
ended by a zero count.

Header checks and splitting are plain Spark expressions, so they stay
inside whole-stage code generation. Encoding and decoding the body walk
varints, which Spark expressions can only do through slow interpreted
lambdas. They run as Arrow-batched Python functions instead, which read and
write each field for a whole batch of rows at once.
"""

from __future__ import annotations

import codecs
import sys
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hashtide.schemas import BAD_BODY, BAD_MAGIC, NULL_VALUE, RECORD_SCHEMA, SHORT_HEADER

# Workers may not have this package on their path; ship the decoder by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER_BYTES = 5
_MAX_VARINT_BYTES = 10
# Array items that are read for all records together.
_MANY_TAGS = 100


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- header


def frame_error(value: Column | str) -> Column:
    """Reason a value has no usable header, checked in order; null when intact.

    ``null_value`` for null, ``short_header`` for empty, ``bad_magic`` when the
    first byte is not 00, ``short_header`` when under five bytes.
    """
    v = _col(value)
    n = F.octet_length(v)
    return (
        F.when(v.isNull(), F.lit(NULL_VALUE))
        .when(n == 0, F.lit(SHORT_HEADER))
        .when(F.substring(v, 1, 1) != F.lit(b"\x00"), F.lit(BAD_MAGIC))
        .when(n < HEADER_BYTES, F.lit(SHORT_HEADER))
    )


def frame_schema_id(value: Column | str) -> Column:
    """Bytes 2-5 as an unsigned big-endian integer (BIGINT, so ``FFFFFFFF`` fits)."""
    v = _col(value)
    return F.conv(F.hex(F.substring(v, 2, 4)), 16, 10).cast("bigint")


def frame_body(value: Column | str) -> Column:
    """Everything after the five header bytes."""
    v = _col(value)
    return F.substring(v, HEADER_BYTES + 1, F.octet_length(v) - HEADER_BYTES)


# ---------------------------------------------------------------- bytes of whole columns


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, offsets)`` of a binary or string column; nulls take part as they are stored."""
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def _places(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Every index of the ranges that begin at ``starts`` and have the given sizes, one range after another."""
    before = np.cumsum(sizes) - sizes
    return np.arange(sizes.sum()) + np.repeat(starts - before, sizes)


def _column(kind: pa.DataType, data: np.ndarray, sizes: np.ndarray, valid: np.ndarray | None = None) -> pa.Array:
    """A binary or string column of values that lie one after another in ``data``."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    if offsets[-1] >= 1 << 31:
        raise ValueError("a batch holds 2 GB or more of text; lower spark.sql.execution.arrow.maxRecordsPerBatch")
    nulls = None if valid is None else pa.array(valid).buffers()[1]
    return pa.Array.from_buffers(kind, len(sizes), [nulls, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])


# ---------------------------------------------------------------- encoder


def _zigzag(n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers as unsigned zigzag codes, and the bytes each takes as a varint."""
    n = n.astype(np.int64)
    codes = ((n << 1) ^ (n >> 63)).view(np.uint64)
    return codes, 1 + sum((codes >> np.uint64(7 * k) > 0).astype(np.int64) for k in range(1, _MAX_VARINT_BYTES))


def _put_varints(out: np.ndarray, at: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> None:
    for k in range(int(sizes.max(initial=0))):
        some = sizes > k
        more = np.where(sizes[some] > k + 1, 128, 0).astype(np.uint8)
        out[at[some] + k] = (codes[some] >> np.uint64(7 * k) & np.uint64(127)).astype(np.uint8) | more


def _put_bytes(out: np.ndarray, at: np.ndarray, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> None:
    out[_places(at, sizes)] = data[_places(starts, sizes)]


def encode_frames(header: pa.Array, dt: pa.Array, id_: pa.Array, text: pa.Array, hashtags: pa.Array) -> pa.Array:
    """Frames of a batch of records; the array is written as a single block.

    A record with a missing field (or a null tag) cannot be framed and gives
    null; callers keep such records apart beforehand. Sizes are computed for
    all records first, so every field is written for the whole batch at once.
    """
    columns = [header, dt, id_, text, hashtags]
    valid = np.logical_and.reduce([c.is_valid().to_numpy(zero_copy_only=False) for c in columns])
    if hashtags.flatten().null_count:
        tagged = hashtags.filter(pa.array(valid))
        holders = pa.compute.list_parent_indices(tagged).filter(tagged.flatten().is_null()).to_numpy()
        valid[np.flatnonzero(valid)[holders]] = False
    header, dt, id_, text, hashtags = (c.filter(pa.array(valid)) for c in columns)
    head, head_at = _buffer(header)
    words, words_at = _buffer(text)
    tags, tags_at = _buffer(hashtags.flatten())
    counts = pa.compute.list_value_length(hashtags).to_numpy().astype(np.int64)
    head_size, text_size, tag_size = np.diff(head_at), np.diff(words_at), np.diff(tags_at)

    numbers = [_zigzag(n) for n in (dt.to_numpy(), id_.to_numpy(), text_size, counts)]
    numbers[3] = numbers[3][0], np.where(counts > 0, numbers[3][1], 0)  # an empty array has no block
    tag_codes, tag_varints = _zigzag(tag_size)
    tag_ends = np.concatenate([[0], np.cumsum(tag_varints + tag_size)])
    row_ends = np.concatenate([[0], np.cumsum(counts)])
    block = tag_ends[row_ends[1:]] - tag_ends[row_ends[:-1]]

    sizes = head_size + sum(size for _, size in numbers) + text_size + block + 1
    out = np.zeros(sizes.sum(), np.uint8)
    at = np.cumsum(sizes) - sizes
    _put_bytes(out, at, head, head_at[:-1], head_size)
    at = at + head_size
    for codes, size in numbers[:3]:
        _put_varints(out, at, codes, size)
        at = at + size
    _put_bytes(out, at, words, words_at[:-1], text_size)
    at = at + text_size
    _put_varints(out, at, *numbers[3])
    tag_at = np.repeat(at + numbers[3][1] - tag_ends[row_ends[:-1]], counts) + tag_ends[:-1]
    _put_varints(out, tag_at, tag_codes, tag_varints)
    _put_bytes(out, tag_at + tag_varints, tags, tags_at[:-1], tag_size)
    every = np.zeros(len(valid), np.int64)
    every[valid] = sizes
    return _column(pa.binary(), out, every, valid)


_encode_udf = F.arrow_udf(encode_frames, T.BinaryType())


def header_bytes(schema_id: int) -> bytes:
    if not 0 <= schema_id <= 0xFFFFFFFF:
        raise ValueError(f"schema id {schema_id} does not fit in four bytes")
    return b"\x00" + schema_id.to_bytes(4, "big")


def encode_body(dt: Column | str, id_: Column | str, text: Column | str, hashtags: Column | str) -> Column:
    """Avro binary datum of one record (no header)."""
    return _encode_udf(F.lit(b""), _col(dt).cast("bigint"), _col(id_).cast("bigint"), _col(text), _col(hashtags))


def encode_frame(
    dt: Column | str,
    id_: Column | str,
    text: Column | str,
    hashtags: Column | str,
    schema_id: int | Column = 1,
    codec: str = "arrow",
) -> Column:
    """Header plus body. ``schema_id`` may be a per-row BIGINT column; for ``codec`` see ``check_codec``."""
    if isinstance(schema_id, int):
        header = F.lit(header_bytes(schema_id))
    else:
        header = F.unhex(F.concat(F.lit("00"), F.lpad(F.hex(schema_id.cast("bigint")), 8, "0")))
    dt, id_ = _col(dt).cast("bigint"), _col(id_).cast("bigint")
    if check_codec(codec) == SPARK_AVRO:
        record = F.struct(dt.alias("dt"), id_.alias("id"), _col(text).alias("text"), _col(hashtags).alias("hashtags"))
        whole = dt.isNotNull() & id_.isNotNull() & _col(text).isNotNull() & F.forall(_col(hashtags), lambda t: t.isNotNull())
        return F.when(whole, F.concat(header, _spark_avro("to_avro", record)))
    return _encode_udf(header, dt, id_, _col(text), _col(hashtags))


# ---------------------------------------------------------------- Spark's own Avro functions

SPARK_AVRO = "spark-avro"
AVRO_RECORD = """{"type": "record", "name": "Record", "fields": [
  {"name": "dt", "type": "long"}, {"name": "id", "type": "long"}, {"name": "text", "type": "string"},
  {"name": "hashtags", "type": {"type": "array", "items": "string"}}]}"""


def check_codec(codec: str) -> str:
    """``arrow`` is the codec of this module; ``spark-avro`` runs in the JVM and needs that module on the classpath."""
    if codec not in ("arrow", SPARK_AVRO):
        raise ValueError(f"unknown codec {codec!r}; choose 'arrow' or '{SPARK_AVRO}'")
    return codec


def _spark_avro(name: str, value: Column, *options: dict) -> Column:
    from pyspark.sql.avro import functions as avro

    return getattr(avro, name)(value, AVRO_RECORD, *options)


# ---------------------------------------------------------------- decoder


def _longs(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The varint at each position, the position behind it, and whether it is whole."""
    codes, at, whole = np.zeros(len(at), np.uint64), at.copy(), np.ones(len(at), bool)
    open_ = np.arange(len(at))
    for k in range(_MAX_VARINT_BYTES):
        inside = at[open_] < end[open_]
        whole[open_[~inside]] = False
        open_ = open_[inside]
        byte = data[at[open_]]
        at[open_] += 1
        codes[open_] |= (byte & 127).astype(np.uint64) << np.uint64(7 * k)
        open_ = open_[byte >= 128]
        if not len(open_):
            break
    whole[open_] = False
    return (codes >> np.uint64(1)).view(np.int64) ^ -(codes & np.uint64(1)).view(np.int64), at, whole


def _strings(data: np.ndarray, at: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and size of the string at each position, and whether it is whole."""
    size, at, whole = _longs(data, at, end)
    return at, size, whole & (size >= 0) & (size <= end - at)


def _texts(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Slices of ``data`` as text; bytes that are not UTF-8 become replacement characters."""
    joined = data[_places(starts, sizes)]
    if len(joined) and joined.max() >= 128:
        ends = np.cumsum(sizes)
        holder = lambda place: int(np.searchsorted(ends, place, "right"))
        # A character cut in two by a boundary would look whole in the joined bytes.
        heads = (ends - sizes)[sizes > 0]
        cut = heads[joined[heads] & 0xC0 == 0x80]
        broken = {holder(p) for p in cut} | {holder(p - 1) for p in cut if p > 0}
        at = 0
        while at < len(joined):
            try:
                codecs.utf_8_decode(memoryview(joined)[at:], "strict", True)
                break
            except UnicodeDecodeError as error:
                row = holder(at + error.start)
                broken.add(row)
                at = int(ends[row])
        if broken:
            rows = sorted(broken)
            mended = [bytes(data[starts[r] : starts[r] + sizes[r]]).decode("utf-8", "replace").encode() for r in rows]
            starts, sizes = starts.copy(), sizes.copy()
            sizes[rows] = [len(m) for m in mended]
            starts[rows] = len(data) + np.cumsum(sizes[rows]) - sizes[rows]
            joined = np.concatenate([data, np.frombuffer(b"".join(mended), np.uint8)])[_places(starts, sizes)]
    return _column(pa.string(), joined, sizes)


def _tags(data: np.ndarray, at: np.ndarray, end: np.ndarray, whole: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Record, start and size of every array item, in order. Clears ``whole`` where an array is broken.

    All arrays are walked together, an item of each at a time. The few that
    are still going after ``_MANY_TAGS`` items are finished one by one.
    """
    rows, left = np.flatnonzero(whole), np.zeros(len(at), np.int64)
    at, found = at.copy(), []
    for _ in range(_MANY_TAGS):
        fresh = rows[left[rows] == 0]
        count, at[fresh], good = _longs(data, at[fresh], end[fresh])
        sized = good & (count < 0)  # a negative count is followed by the block's size in bytes
        _, at[fresh[sized]], good[sized] = _longs(data, at[fresh[sized]], end[fresh[sized]])
        left[fresh] = np.where(count == np.iinfo(np.int64).min, np.iinfo(np.int64).max, np.abs(count))
        whole[fresh[~good]] = False
        rows = rows[whole[rows] & (left[rows] > 0)]
        if not len(rows):
            break
        start, size, good = _strings(data, at[rows], end[rows])
        whole[rows[~good]] = False
        rows, start, size = rows[good], start[good], size[good]
        found.append((rows, start, size))
        at[rows] = start + size
        left[rows] -= 1
    else:
        for row in rows:
            items, whole[row] = _tags_of_one(data, int(at[row]), int(end[row]), int(left[row]))
            found.append((np.full(len(items), row), *np.array(items, np.int64).reshape(-1, 2).T))
    if not found:
        return (np.zeros(0, np.int64),) * 3
    holder, start, size = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(holder, kind="stable")
    order = order[whole[holder[order]]]
    return holder[order], start[order], size[order]


def _tags_of_one(data: np.ndarray, at: int, end: int, left: int) -> tuple[list[tuple[int, int]], bool]:
    """The rest of one array, of which ``left`` items of the current block remain; false if it is broken."""
    buf, base, place, found = data[at:end].tobytes(), at, 0, []

    def long() -> int:
        nonlocal place
        code = 0
        for k in range(_MAX_VARINT_BYTES):
            byte = buf[place]
            place += 1
            code |= (byte & 127) << 7 * k
            if byte < 128:
                code &= (1 << 64) - 1
                return (code >> 1) ^ -(code & 1)
        raise IndexError

    try:
        while True:
            while left:
                size = long()
                if not 0 <= size <= len(buf) - place:
                    return found, False
                found.append((base + place, size))
                place += size
                left -= 1
            left = long()
            if left < 0:
                left = -left
                long()
            if left == 0:
                return found, True
    except IndexError:
        return found, False


_ARROW_TYPES = {"dt": pa.int64(), "id": pa.int64(), "text": pa.string(), "hashtags": pa.list_(pa.string())}
RECORD_FIELDS = tuple(_ARROW_TYPES)


def decode_bodies(bodies: pa.Array, fields: tuple[str, ...] = RECORD_FIELDS) -> pa.Array:
    """Decode a batch of frame bodies to structs of ``fields``; null bodies and broken ones give null.

    Each field is found for the whole batch before the next. Every length is
    checked; the bytes of fields not asked for are passed over.
    """
    data, offsets = _buffer(bodies)
    end = offsets[1:]
    whole = bodies.is_valid().to_numpy(zero_copy_only=False).copy()
    dt, at, good = _longs(data, offsets[:-1], end)
    whole &= good
    id_, at, good = _longs(data, at, end)
    whole &= good
    start, size, good = _strings(data, at, end)
    whole &= good
    start, size = np.where(whole, start, 0), np.where(whole, size, 0)
    holder, tag_start, tag_size = _tags(data, start + size, end, whole)
    columns = {"dt": lambda: pa.array(dt), "id": lambda: pa.array(id_), "text": lambda: _texts(data, start, np.where(whole, size, 0))}
    lengths = np.bincount(holder, minlength=len(bodies))
    list_at = pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32))
    columns["hashtags"] = lambda: pa.ListArray.from_arrays(list_at, _texts(data, tag_start, tag_size))
    return pa.StructArray.from_arrays(
        [columns[f]() for f in fields], fields=[pa.field(f, _ARROW_TYPES[f]) for f in fields], mask=pa.array(~whole)
    )


@cache
def _decoder(fields: tuple[str, ...]):
    def decode(bodies: pa.Array) -> pa.Array:
        return decode_bodies(bodies, fields)

    return F.arrow_udf(decode, T.StructType([RECORD_SCHEMA[f] for f in fields])).asNondeterministic()


def decode_body(body: Column | str, fields: tuple[str, ...] = RECORD_FIELDS, codec: str = "arrow") -> Column:
    """Struct of the named record fields of a frame body, null when undecodable.

    Name only the fields a query reads: the others are checked but never
    turned into values or sent back to the JVM. Marked nondeterministic so
    the optimizer evaluates it once per row instead of once per extracted field.
    """
    if check_codec(codec) == SPARK_AVRO:
        return _spark_avro("from_avro", _col(body), {"mode": "PERMISSIVE"})
    return _decoder(tuple(fields))(_col(body))


def decode_error(value: Column | str, record: Column | str) -> Column:
    """Error code of a value given its decoded record: the header reason, else bad_body."""
    return F.coalesce(frame_error(value), F.when(_col(record).isNull(), F.lit(BAD_BODY)))

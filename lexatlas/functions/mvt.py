"""Minimal Mapbox Vector Tile 2.1 encoding for point layers.

Protocol-buffer wire format written by hand: a tile is a list of layers; a
layer holds its name, extent, version, a key table, features and a value
table; a point feature holds tag pairs (key index, value index), its type
and one MoveTo command.  Each point's feature indexes its values from a
known offset, so the points of a tile can be encoded anywhere and their
bytes concatenated in offset order.
"""

from __future__ import annotations

# Field numbers of the vector tile schema.
TILE_LAYERS = 3
LAYER_NAME, LAYER_FEATURES, LAYER_KEYS, LAYER_VALUES, LAYER_EXTENT, LAYER_VERSION = 1, 2, 3, 4, 5, 15
FEATURE_TAGS, FEATURE_TYPE, FEATURE_GEOMETRY = 2, 3, 4
VALUE_STRING = 1
POINT = 1
MOVE_TO_ONE = (1 & 0x7) | (1 << 3)
WIRE_VARINT, WIRE_BYTES = 0, 2


def varint(n: int) -> bytes:
    out = bytearray()
    while True:
        b = n & 0x7F
        n >>= 7
        if n:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def zigzag(n: int) -> int:
    return (n << 1) ^ (n >> 63)


def key(field: int, wire: int) -> bytes:
    return varint((field << 3) | wire)


def length_delimited(field: int, payload: bytes) -> bytes:
    return key(field, WIRE_BYTES) + varint(len(payload)) + payload


def packed(field: int, values: list[int]) -> bytes:
    return length_delimited(field, b"".join(varint(v) for v in values))


def layer_header(name: str, keys: list[str], extent: int = 4096) -> bytes:
    out = [key(LAYER_VERSION, WIRE_VARINT) + varint(2),
           length_delimited(LAYER_NAME, name.encode("utf-8")),
           key(LAYER_EXTENT, WIRE_VARINT) + varint(extent)]
    out.extend(length_delimited(LAYER_KEYS, k.encode("utf-8")) for k in keys)
    return b"".join(out)


def point_feature(px: int, py: int, tags: list[int]) -> bytes:
    body = (packed(FEATURE_TAGS, tags) + key(FEATURE_TYPE, WIRE_VARINT) + varint(POINT)
            + packed(FEATURE_GEOMETRY, [MOVE_TO_ONE, zigzag(px), zigzag(py)]))
    return length_delimited(LAYER_FEATURES, body)


def string_value(s: str) -> bytes:
    return length_delimited(LAYER_VALUES, length_delimited(VALUE_STRING, s.encode("utf-8")))


def wrap_layer(layer: bytes) -> bytes:
    """The tile message holding one layer."""
    return length_delimited(TILE_LAYERS, layer)


# Decoding, for readers and tests.

def _read_varint(buf: bytes, i: int) -> tuple[int, int]:
    shift = result = 0
    while True:
        b = buf[i]
        i += 1
        result |= (b & 0x7F) << shift
        if not b & 0x80:
            return result, i
        shift += 7


def _fields(buf: bytes):
    i = 0
    while i < len(buf):
        k, i = _read_varint(buf, i)
        field, wire = k >> 3, k & 7
        if wire == WIRE_VARINT:
            v, i = _read_varint(buf, i)
            yield field, v
        elif wire == WIRE_BYTES:
            n, i = _read_varint(buf, i)
            yield field, buf[i:i + n]
            i += n
        else:
            raise ValueError(f"unsupported wire type {wire}")


def _unpack(buf: bytes) -> list[int]:
    out, i = [], 0
    while i < len(buf):
        v, i = _read_varint(buf, i)
        out.append(v)
    return out


def decode_tile(buf: bytes) -> list[dict]:
    """Layers as dicts: name, extent, version, features [(px, py, {key: value})]."""
    layers = []
    for field, payload in _fields(bytes(buf)):
        if field != TILE_LAYERS:
            continue
        layer = {"keys": [], "values": [], "raw": [], "extent": None, "version": None}
        for f, v in _fields(payload):
            if f == LAYER_NAME:
                layer["name"] = v.decode("utf-8")
            elif f == LAYER_KEYS:
                layer["keys"].append(v.decode("utf-8"))
            elif f == LAYER_VALUES:
                layer["values"].append(dict(_fields(v))[VALUE_STRING].decode("utf-8"))
            elif f == LAYER_FEATURES:
                layer["raw"].append(dict(_fields(v)))
            elif f == LAYER_EXTENT:
                layer["extent"] = v
            elif f == LAYER_VERSION:
                layer["version"] = v
        feats = []
        for raw in layer.pop("raw"):
            tags = _unpack(raw.get(FEATURE_TAGS, b""))
            geom = _unpack(raw[FEATURE_GEOMETRY])
            props = {layer["keys"][tags[j]]: layer["values"][tags[j + 1]] for j in range(0, len(tags), 2)}
            px = (geom[1] >> 1) ^ -(geom[1] & 1)
            py = (geom[2] >> 1) ^ -(geom[2] & 1)
            feats.append((px, py, props))
        layer["features"] = feats
        del layer["values"]
        layers.append(layer)
    return layers


_SMALL_VARINTS = [varint(i) for i in range(1 << 14)]
_FEATURE_TYPE = key(FEATURE_TYPE, WIRE_VARINT) + varint(POINT)
_TAGS_KEY = key(FEATURE_TAGS, WIRE_BYTES)
_GEOMETRY_KEY = key(FEATURE_GEOMETRY, WIRE_BYTES)
_FEATURE_KEY = key(LAYER_FEATURES, WIRE_BYTES)


def _v(n: int) -> bytes:
    return _SMALL_VARINTS[n] if n < 16384 else varint(n)


def encode_points(px, py, keys, values, starts, key_index: dict[str, int]) -> tuple[list[bytes], list[bytes]]:
    """Feature bytes and value bytes of many points at once.

    The same bytes as :func:`point_feature` and :func:`string_value`, with
    small varints and repeated values looked up instead of rebuilt.
    """
    value_cache: dict[str, bytes] = {}
    feats, vals = [], []
    for x, y, ks, vs, start in zip(px, py, keys, values, starts):
        start = int(start)
        tags = bytearray()
        vbytes = bytearray()
        for j, (k, v) in enumerate(zip(ks, vs)):
            tags += _v(key_index[k])
            tags += _v(start + j)
            enc = value_cache.get(v)
            if enc is None:
                enc = string_value(v)
                value_cache[v] = enc
            vbytes += enc
        x, y = int(x), int(y)
        geom = b"\x09" + _v(zigzag(x)) + _v(zigzag(y))
        body = (_TAGS_KEY + _v(len(tags)) + bytes(tags) + _FEATURE_TYPE
                + _GEOMETRY_KEY + _v(len(geom)) + geom)
        feats.append(_FEATURE_KEY + _v(len(body)) + body)
        vals.append(bytes(vbytes))
    return feats, vals

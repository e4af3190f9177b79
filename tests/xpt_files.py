"""A small SAS version 5 transport writer and an independent plain-Python reader.

Both follow the published layout (SAS technical paper TS-140) and exist only
to test the Spark decoder: the writer builds files with known content, and
the reader decodes files one by one without Spark.
"""

from __future__ import annotations

import math
import struct

RECORD = 80


def _pad(b: bytes, n: int) -> bytes:
    return b + b" " * (n - len(b))


def _header(text: str) -> bytes:
    return _pad(text.encode("ascii"), RECORD)


def ibm_bytes(x: float | None, length: int = 8, missing: bytes = b".") -> bytes:
    """IBM hexadecimal floating point, big-endian, cut to ``length`` bytes."""
    if x is None:
        return (missing + b"\x00" * 7)[:length]
    if x == 0:
        return b"\x00" * length
    sign = 0x80 if x < 0 else 0
    m, e2 = math.frexp(abs(x))
    exp16 = (e2 + 3) // 4
    frac = int(round(abs(x) / 16.0**exp16 * 2**56))
    if frac >= 2**56:
        frac >>= 4
        exp16 += 1
    return (bytes([sign | (exp16 + 64)]) + frac.to_bytes(7, "big"))[:length]


def write_xpt(member: str, variables, rows, cut: int = 0) -> bytes:
    """Bytes of a one-member transport file.

    ``variables`` is a list of ``(name, 'num'|'char', length)``; ``rows`` a
    list of tuples (numbers as float/None, text as str or raw bytes).
    ``cut`` drops that many bytes from the end to make a damaged file.
    """
    out = [
        _header("HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!000000000000000000000000000000"),
        _pad(b"SAS     SAS     SASLIB  9.4     X64_10PR", 64) + b"01JAN27:00:00:00",
        _pad(b"01JAN27:00:00:00", RECORD),
        _header("HEADER RECORD*******MEMBER  HEADER RECORD!!!!!!!000000000000000001600000000140"),
        _header("HEADER RECORD*******DSCRPTR HEADER RECORD!!!!!!!000000000000000000000000000000"),
        _pad(b"SAS     " + _pad(member.encode("ascii"), 8) + b"SASDATA 9.4     X64_10PR", 64) + b"01JAN27:00:00:00",
        _pad(b"01JAN27:00:00:00", RECORD),
        _header(f"HEADER RECORD*******NAMESTR HEADER RECORD!!!!!!!000000{len(variables):04d}00000000000000000000"),
    ]
    namestrs = b""
    pos = 0
    for i, (name, kind, length) in enumerate(variables):
        ntype = 1 if kind == "num" else 2
        rec = struct.pack(">hhhh", ntype, 0, length, i + 1)
        rec += _pad(name.encode("ascii"), 8) + _pad(name.encode("ascii"), 40)
        rec += b" " * 8 + struct.pack(">hhh", 0, 0, 0) + b"  " + b" " * 8 + struct.pack(">hh", 0, 0)
        rec += struct.pack(">i", pos) + b"\x00" * 52
        assert len(rec) == 140
        namestrs += rec
        pos += length
    namestrs += b" " * ((-len(namestrs)) % RECORD)
    out.append(namestrs)
    out.append(_header("HEADER RECORD*******OBS     HEADER RECORD!!!!!!!000000000000000000000000000000"))
    data = b""
    for row in rows:
        for (name, kind, length), value in zip(variables, row):
            if kind == "num":
                data += ibm_bytes(value, length)
            else:
                raw = value if isinstance(value, bytes) else value.encode("utf-8")
                data += _pad(raw[:length], length)
    data += b" " * ((-len(data)) % RECORD)
    body = b"".join(out) + data
    return body[: len(body) - cut] if cut else body


def ibm_value(raw: bytes) -> float | None:
    raw = raw + b"\x00" * (8 - len(raw))
    if raw[1:] == b"\x00" * 7 and (raw[0] in b"._" or 0x41 <= raw[0] <= 0x5A):
        return None
    sign = -1.0 if raw[0] & 0x80 else 1.0
    exponent = (raw[0] & 0x7F) - 64
    fraction = int.from_bytes(raw[1:], "big")
    return sign * fraction * 2.0 ** (4 * exponent - 56)


def read_xpt(content: bytes, text: str = "utf-8"):
    """``(member, variables, rows)`` or ``None`` when the file is unreadable."""
    if len(content) % RECORD or len(content) < 10 * RECORD:
        return None
    if not content.startswith(b"HEADER RECORD*******LIBRARY HEADER RECORD!!!!!!!"):
        return None
    member = content[5 * RECORD + 8: 5 * RECORD + 16].decode("ascii").rstrip().upper()
    n_vars = int(content[7 * RECORD + 54: 7 * RECORD + 58])
    variables = []
    for i in range(n_vars):
        rec = content[8 * RECORD + i * 140: 8 * RECORD + (i + 1) * 140]
        ntype, _, length, _ = struct.unpack(">hhhh", rec[:8])
        name = rec[8:16].decode("ascii").rstrip()
        (position,) = struct.unpack(">i", rec[84:88])
        variables.append((name, ntype, length, position))
    obs_at = 8 * RECORD + -(-n_vars * 140 // RECORD) * RECORD
    if not content[obs_at:].startswith(b"HEADER RECORD*******OBS     HEADER RECORD!!!!!!!"):
        return None
    data = content[obs_at + RECORD:]
    width = sum(v[2] for v in variables)
    n = len(data) // width if width else 0
    while n > 0 and len(data) - (n - 1) * width < RECORD and data[(n - 1) * width: n * width] == b" " * width:
        n -= 1
    rows = []
    for k in range(n):
        row = []
        for name, ntype, length, position in variables:
            raw = data[k * width + position: k * width + position + length]
            if ntype == 1:
                row.append(ibm_value(raw))
            else:
                value = raw.rstrip(b" ")
                if text == "utf-8":
                    try:
                        value = value.decode("utf-8")
                    except UnicodeDecodeError:
                        return None
                row.append(value)
        rows.append(tuple(row))
    return member, variables, rows

"""RFC 4180 record splitting for one CSV file, keeping each record's raw text.

This is the per-file helper of the CSV loader: Spark distributes file versions over tasks and
calls it once per file. It only splits records and fields; validation and typing are Spark
expressions applied afterwards. Gzip content is recognised by its magic bytes, a UTF-8
byte-order mark is dropped, and records end at LF or CRLF outside quotes.
"""

from __future__ import annotations

import io
import re
import zlib

GZIP_MAGIC = b"\x1f\x8b"
_PLAIN = re.compile(r'[^",\r\n]+')


def _unzipped(content: bytes) -> tuple[bytes, bool]:
    """What a gzip file holds, and whether it is whole; of a damaged one, what lies before the damage."""
    out = io.BytesIO()
    while content[:2] == GZIP_MAGIC:
        member = zlib.decompressobj(wbits=31)
        at = 0
        try:
            for at in range(0, len(content), 256):
                out.write(member.decompress(content[at:at + 256]))
                if member.eof:
                    break
        except zlib.error:
            pass
        if not member.eof:
            return out.getvalue(), False
        content = member.unused_data + content[at + 256:]
    return out.getvalue(), True


def file_text(content: bytes) -> tuple[str, bool]:
    """The text of a file, and whether it is whole."""
    whole = True
    if content[:2] == GZIP_MAGIC:
        content, whole = _unzipped(content)
    text = content.decode("utf-8", errors="replace")
    return text[1:] if text.startswith("\ufeff") else text, whole


def _quoted_record(text: str, start: int) -> tuple[int, list[str]]:
    """Where the record that begins at ``start`` ends, and its fields."""
    fields: list[str] = []
    field: list[str] = []
    quoted = False
    i, n = start, len(text)
    while i < n:
        if quoted:
            end = text.find('"', i)
            end = n if end < 0 else end
            if end > i:
                field.append(text[i:end])
            if text.startswith('""', end):
                field.append('"')
                i = end + 2
            else:
                quoted = False
                i = min(end + 1, n)
            continue
        if plain := _PLAIN.match(text, i):
            field.append(plain[0])
            i = plain.end()
            continue
        c = text[i]
        if c == "\n" or text.startswith("\r\n", i):
            break
        if c == ",":
            fields.append("".join(field))
            field = []
        elif c == '"' and not field:
            quoted = True
        else:
            field.append(c)
        i += 1
    fields.append("".join(field))
    return i, fields


def split_records(text: str) -> list[tuple[str, list[str]]]:
    """Return ``(raw, fields)`` per record; ``raw`` excludes the line ending."""
    out: list[tuple[str, list[str]]] = []
    n = len(text)
    i = 0
    while i < n:
        end = text.find("\n", i)
        line = text[i:] if end < 0 else text[i:end]
        if '"' in line:
            end, fields = _quoted_record(text, i)
            out.append((text[i:end], fields))
            i = end + (2 if text.startswith("\r", end) else 1)
        else:
            line = line.removesuffix("\r") if end >= 0 else line
            out.append((line, line.split(",")))
            i = n if end < 0 else end + 1
    return out


def data_records(content: bytes | None) -> list[tuple[int, str, list[str], bool]]:
    """Data records of a file (header skipped) as ``(row_number, raw, fields, cut_off)``, 1-based.

    ``cut_off`` marks the record in which a damaged file ends; its last value may have lost its end.
    """
    if content is None:
        return []
    text, whole = file_text(content)
    records = split_records(text)
    cut_at = len(records) - 1 if not whole and not text.endswith("\n") else None
    return [(k, raw, fields, k == cut_at) for k, (raw, fields) in enumerate(records[1:], start=1)]

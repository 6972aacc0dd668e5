"""Text of simple PDF files, decoded with the standard library.

This is the per-file helper behind the distributed ``pdf_text`` job; Spark spreads files over
tasks and hands them to it in Arrow batches. It reads what text-only PDFs (such as generated
invoices) contain: the page tree, each page's content streams (plain or Flate-compressed) and
the strings shown by the text operators ``Tj``, ``TJ``, ``'`` and ``"``, in content order, one
line per operator. Strings are decoded from PDF escapes and the WinAnsi code page. A file whose
trailer names ``/Encrypt`` is reported as encrypted; anything else that cannot be read
(not a PDF, truncated, no readable page content) as unreadable.
"""

from __future__ import annotations

import re
import zlib

OK, ENCRYPTED, UNREADABLE = "ok", "encrypted", "unreadable"

_OBJ = re.compile(rb"(\d+)\s+(\d+)\s+obj\b(.*?)\bendobj", re.S)
_REF = re.compile(rb"(\d+)\s+\d+\s+R")
_STREAM = re.compile(rb"stream\r?\n(.*?)\r?\n?endstream", re.S)
_TRAILER = re.compile(rb"trailer\s*<<(.*?)>>\s*startxref", re.S)
_ESCAPES = {ord("n"): b"\n", ord("r"): b"\r", ord("t"): b"\t", ord("b"): b"\b", ord("f"): b"\f",
            ord("("): b"(", ord(")"): b")", ord("\\"): b"\\"}


_UNASSIGNED = {0x81, 0x8D, 0x8F, 0x90, 0x9D}


def _winansi(raw: bytes) -> str:
    """WinAnsi is Windows code page 1252; its five unassigned bytes keep their Latin-1 value."""
    try:
        return raw.decode("cp1252")
    except UnicodeDecodeError:
        return "".join(chr(b) if b in _UNASSIGNED else bytes([b]).decode("cp1252") for b in raw)


def _literal(data: bytes, i: int) -> tuple[bytes, int]:
    """Read a literal string starting after '(' at ``i``; returns (bytes, index after ')')."""
    out = bytearray()
    depth = 1
    n = len(data)
    while i < n:
        c = data[i]
        if c == 0x5C:  # backslash
            i += 1
            if i >= n:
                break
            e = data[i]
            if e in _ESCAPES:
                out += _ESCAPES[e]
                i += 1
            elif 0x30 <= e <= 0x37:
                j = i
                while j < n and j < i + 3 and 0x30 <= data[j] <= 0x37:
                    j += 1
                out.append(int(data[i:j], 8) & 0xFF)
                i = j
            elif e in (0x0A, 0x0D):
                i += 1
                if e == 0x0D and i < n and data[i] == 0x0A:
                    i += 1
            else:
                out.append(e)
                i += 1
            continue
        if c == 0x28:
            depth += 1
        elif c == 0x29:
            depth -= 1
            if depth == 0:
                return bytes(out), i + 1
        out.append(c)
        i += 1
    raise ValueError("unterminated string")


def _hex(data: bytes, i: int) -> tuple[bytes, int]:
    j = data.index(b">", i)
    digits = re.sub(rb"\s", b"", data[i:j])
    if len(digits) % 2:
        digits += b"0"
    return bytes.fromhex(digits.decode("ascii")), j + 1


def shown_strings(content: bytes) -> list[str]:
    """Strings shown by text operators of one content stream, one entry per operator."""
    lines: list[str] = []
    operands: list[bytes] = []
    array: list[bytes] | None = None
    i, n = 0, len(content)
    while i < n:
        c = content[i]
        if c == 0x28:
            s, i = _literal(content, i + 1)
            (array if array is not None else operands).append(s)
        elif content[i:i + 2] == b"<<":  # properties of marked content
            i += 2
        elif c == 0x3C and i + 1 < n:
            s, i = _hex(content, i + 1)
            (array if array is not None else operands).append(s)
        elif c == 0x5B:
            array = []
            i += 1
        elif c == 0x5D:
            operands.append(b"".join(array or []))
            array = None
            i += 1
        elif c == 0x25:  # comment to end of line
            while i < n and content[i] not in (0x0A, 0x0D):
                i += 1
        elif chr(c).isalpha() or c in (0x27, 0x22, 0x2A):
            j = i + 1
            while j < n and (chr(content[j]).isalpha() or content[j] == 0x2A):
                j += 1
            op = content[i:j]
            if op in (b"Tj", b"TJ", b"'", b'"') and operands:
                lines.append(_winansi(operands[-1]))
            operands = []
            i = j
        else:
            i += 1
    return lines


def _decoded_stream(body: bytes) -> bytes | None:
    m = _STREAM.search(body)
    if not m:
        return None
    raw = m.group(1)
    head = body[: m.start()]
    if b"/FlateDecode" in head or b"/Fl " in head:
        return zlib.decompress(raw)
    if b"/Filter" in head:
        return None
    return raw


def _page_contents(objects: dict[int, bytes], root: bytes) -> list[int]:
    """Content stream object numbers of every page, in page-tree order."""
    cat = _REF.search(re.search(rb"/Root\s+(\d+\s+\d+\s+R)", root).group(1))
    catalog = objects[int(cat.group(1))]
    pages_ref = re.search(rb"/Pages\s+(\d+)\s+\d+\s+R", catalog)
    out: list[int] = []
    stack = [int(pages_ref.group(1))]
    seen = set()
    while stack:
        num = stack.pop(0)
        if num in seen or num not in objects:
            continue
        seen.add(num)
        node = objects[num]
        kids = re.search(rb"/Kids\s*\[(.*?)\]", node, re.S)
        if kids and re.search(rb"/Type\s*/Pages\b", node):
            stack = [int(k) for k in _REF.findall(kids.group(1))] + stack
            continue
        contents = re.search(rb"/Contents\s*(\[(.*?)\]|\d+\s+\d+\s+R)", node, re.S)
        if contents:
            out += [int(k) for k in _REF.findall(contents.group(1))]
    return out


def pdf_text(data: bytes | None) -> tuple[str | None, str]:
    """Return ``(text, status)`` for one file's bytes."""
    if data is None or not data.startswith(b"%PDF-"):
        return None, UNREADABLE
    tail = data[-2048:]
    if b"%%EOF" not in tail:
        return None, UNREADABLE
    trailers = _TRAILER.findall(data)
    if any(b"/Encrypt" in t for t in trailers):
        return None, ENCRYPTED
    if not trailers:
        return None, UNREADABLE
    try:
        objects = {int(m.group(1)): m.group(3) for m in _OBJ.finditer(data)}
        streams = _page_contents(objects, trailers[-1])
        lines: list[str] = []
        decoded_any = False
        for num in streams:
            content = _decoded_stream(objects.get(num, b""))
            if content is None:
                continue
            decoded_any = True
            lines += shown_strings(content)
    except (ValueError, AttributeError, KeyError, zlib.error):
        return None, UNREADABLE
    if not decoded_any:
        return None, UNREADABLE
    return "\n".join(lines), OK

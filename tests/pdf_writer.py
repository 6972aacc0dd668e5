"""Write minimal one-page PDFs for decoder round trips (test input only)."""

from __future__ import annotations

import zlib


def _escape(s: str) -> bytes:
    raw = s.encode("cp1252")
    return raw.replace(b"\\", b"\\\\").replace(b"(", b"\\(").replace(b")", b"\\)")


def make_pdf(lines, compress=False, encrypt=False) -> bytes:
    body = b"BT /F1 11 Tf 14 TL 72 740 Td " + b" T* ".join(b"(" + _escape(x) + b") Tj" for x in lines) + b" ET"
    head = b""
    if compress:
        body = zlib.compress(body)
        head = b" /Filter /FlateDecode"
    objs = [b"<< /Type /Catalog /Pages 2 0 R >>", b"<< /Type /Pages /Kids [3 0 R] /Count 1 >>",
            b"<< /Type /Page /Parent 2 0 R /Contents 4 0 R >>",
            b"<< /Length " + str(len(body)).encode() + head + b" >>\nstream\n" + body + b"\nendstream"]
    out = bytearray(b"%PDF-1.4\n")
    for i, o in enumerate(objs, start=1):
        out += f"{i} 0 obj\n".encode() + o + b"\nendobj\n"
    trailer = b"<< /Size 5 /Root 1 0 R" + (b" /Encrypt 6 0 R" if encrypt else b"") + b" >>"
    out += b"xref\n0 5\ntrailer\n" + trailer + b"\nstartxref\n9\n%%EOF\n"
    return bytes(out)

"""Plain-Python statement of the record and report rules, one line at a time.

The tests compare the Spark jobs with these functions on the same rows.
Field splitting here uses the direct rule (a comma splits when an even number
of quotes follows it) with a lookahead regex, independent of the linear scan
the library uses.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

WS = "".join(chr(c) for c in range(0x21))
SPLIT = re.compile(r',(?=(?:[^"]*"[^"]*")*[^"]*\Z)')
JAVA_DOUBLE = re.compile(
    r"[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)"
)
INTEGER = re.compile(r"[+-]?[0-9]+")
FIELDS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date", "unit_price", "customer_id", "country")


def strip(s: str) -> str:
    return s.strip(WS)


def split_line(line: str) -> list[str]:
    parts = SPLIT.split(line)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line else [""]


def unquote(s: str) -> str:
    if len(s) >= 2 and s.startswith('"') and s.endswith('"'):
        return s[1:-1]
    return s


def java_double(s: str):
    if not JAVA_DOUBLE.fullmatch(s):
        return None
    body = s.lstrip("+-")
    sign = -1.0 if s.startswith("-") else 1.0
    if body == "NaN":
        return math.nan
    if body == "Infinity":
        return sign * math.inf
    if body[:2].lower() == "0x":
        return sign * float.fromhex(body.rstrip("fFdD"))
    return sign * float(body.rstrip("fFdD"))


def java_int(s: str):
    if not INTEGER.fullmatch(s):
        return None
    v = int(s)
    return v if -(2**31) <= v < 2**31 else None


def parse_line(raw: bytes) -> dict | None:
    """The record of one export line, or None when the line is dropped."""
    line = raw.decode("utf-8", "replace")
    if line.startswith("InvoiceNo"):
        return None
    parts = split_line(line)
    if len(parts) < 8:
        return None
    rec = {name: strip(parts[i]) for i, name in enumerate(FIELDS)}
    rec["description"] = unquote(rec["description"])
    return rec


def normalize_staged(row: dict) -> dict | None:
    if (row["invoice_no"] or "").startswith("InvoiceNo"):
        return None
    rec = {name: strip(row[name] or "") for name in FIELDS}
    rec["description"] = unquote(rec["description"])
    return rec


def printable(key: str) -> bool:
    return "\t" not in key.lstrip(WS) and strip(key) != ""


def sales(records) -> list[tuple]:
    totals = defaultdict(float)
    for r in records:
        q, p = java_double(r["quantity"]), java_double(r["unit_price"])
        if r["country"] != "" and q is not None and p is not None:
            totals[r["country"]] += q * p
    return sorted(totals.items(), key=lambda kv: kv[0].encode("utf-8"))


def products(records) -> list[tuple]:
    totals = Counter()
    for r in records:
        u = java_int(r["quantity"])
        if r["description"] != "" and u is not None and u > 0:
            totals[r["description"]] += u
    rows = [(strip(k), v) for k, v in totals.items() if printable(k)]
    return sorted(rows, key=lambda kv: (-kv[1], kv[0].encode("utf-8")))


def customers(records) -> list[tuple]:
    totals = Counter(r["customer_id"] for r in records if r["customer_id"] != "")
    rows = [(strip(k), v) for k, v in totals.items() if printable(k)]
    return sorted(rows, key=lambda kv: (-kv[1], kv[0].encode("utf-8")))


def reached(records) -> dict:
    """Records that reach each report's grouping."""
    n = Counter()
    for r in records:
        q, p, u = java_double(r["quantity"]), java_double(r["unit_price"]), java_int(r["quantity"])
        n["sales_per_country"] += r["country"] != "" and q is not None and p is not None
        n["most_sold_products"] += r["description"] != "" and u is not None and u > 0
        n["most_active_customers"] += r["customer_id"] != ""
    return n


def tally_rows(rows) -> list[tuple]:
    """Saved ``key<TAB>total`` lines as ranked ``(folder, key, total)`` rows."""
    out = []
    for folder, line in rows:
        t = strip(line)
        if t == "":
            continue
        parts = t.split("\t")
        while parts and parts[-1] == "":
            parts.pop()
        if len(parts) != 2:
            continue
        total = strip(parts[1])
        if not INTEGER.fullmatch(total) or not (-(2**63) <= int(total) < 2**63):
            continue
        out.append((folder, strip(parts[0]), int(total)))
    return sorted(out, key=lambda r: (r[0].encode("utf-8"), -r[2], r[1].encode("utf-8")))

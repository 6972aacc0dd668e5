"""Plain sequential models of the keyed and literal opportunity merges, used as test oracles."""

from __future__ import annotations

TRACKED = ["opp_stage", "opp_amount", "prob", "close_date"]
FIELDS = ["opp_id", "company_name", "close_date", "opp_stage", "opp_name", "opp_desc", "opp_amount", "prob"]
INSERT_TAG = "TASK Insert:update_opp_task "
UPDATE_TAG = "TASK Update:update_opp_task "


def _batches(raw_rows):
    batches = {}
    for r in raw_rows:
        batches.setdefault((r["modification_time"], r["path"]), []).append(r)
    return [(k, sorted(v, key=lambda r: r["row_number"])) for k, v in sorted(batches.items())]


def keyed(raw_rows):
    target = {}
    for (mtime, _), rows in _batches(raw_rows):
        last = {}
        for r in rows:
            last[r["opp_id"]] = r
        for key, r in last.items():
            cur = target.get(key)
            if cur is None:
                target[key] = {**{c: r[c] for c in FIELDS}, "last_updated": mtime, "last_updated_by": INSERT_TAG}
            elif any(cur[c] != r[c] for c in TRACKED):
                for c in TRACKED + ["opp_desc"]:
                    cur[c] = r[c]
                cur["last_updated"], cur["last_updated_by"] = mtime, UPDATE_TAG
    return list(target.values())


def literal(raw_rows):
    target = []
    failed = []
    for (mtime, path), rows in _batches(raw_rows):
        def unequal(t, s):
            return any(t[c] is not None and s[c] is not None and t[c] != s[c] for c in TRACKED)
        matches = {}
        matched_sources = set()
        for ti, t in enumerate(target):
            for si, s in enumerate(rows):
                if t["opp_id"] == s["opp_id"] and unequal(t, s):
                    matches.setdefault(ti, []).append(si)
                    matched_sources.add(si)
        if any(len(v) > 1 for v in matches.values()):
            failed.append((path, mtime))
            continue
        new = []
        for ti, t in enumerate(target):
            if ti in matches:
                s = rows[matches[ti][0]]
                t = dict(t)
                for c in TRACKED + ["opp_desc"]:
                    t[c] = s[c]
                t["last_updated"], t["last_updated_by"] = mtime, UPDATE_TAG
            new.append(t)
        for si, s in enumerate(rows):
            if si not in matched_sources:
                new.append({**{c: s[c] for c in FIELDS}, "last_updated": mtime, "last_updated_by": INSERT_TAG})
        target = new
    return target, failed

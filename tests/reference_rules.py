"""Row-at-a-time Python versions of the CRM cleaning rules, used as brute-force references in tests."""

from __future__ import annotations

from collections import defaultdict

from subscriberlake.functions import gender as gender_rules

STATUS = {"ACTIVE": 1, "IDLE": 2, "SUSPEND": 3, "DEACTIVATE": 4}
FIELDS = ["msisdn", "gender", "year_of_birth", "system_status", "mobile_type", "value_segment"]


def _key(value, nulls_first):
    if value is None:
        return (0,) if nulls_first else (2,)
    return (1, value.encode("utf-8") if isinstance(value, str) else value)


def clean(rows, lifecycle: bool):
    """rows: dicts of the six fields.  Returns the surviving dicts, one per msisdn."""
    out = []
    for r in rows:
        r = dict(r)
        if lifecycle:
            r["gender"] = gender_rules.LIFECYCLE.label(r["gender"])
            keep = r["year_of_birth"] is None or r["year_of_birth"] < 2024
        else:
            g = (r["gender"] or "").lower() if r["gender"] is not None else None
            r["gender"] = "Female" if g and g.startswith("f") else "Male" if g and g.startswith("m") else "Not Available"
            keep = r["year_of_birth"] is not None and r["year_of_birth"] <= 2023
        if keep:
            out.append(r)
    groups = defaultdict(list)
    for r in out:
        groups[r["msisdn"]].append(r)
    result = []
    order = ["year_of_birth", "gender", "mobile_type", "system_status", "value_segment"]
    for key, rs in groups.items():
        rs.sort(key=lambda r: tuple(_key(r[c], lifecycle) for c in order))
        drop = [False] * len(rs)
        for i, r in enumerate(rs):
            nxt = rs[i + 1] if i + 1 < len(rs) else None
            prv = rs[i - 1] if i > 0 else None

            def same(o):
                return (
                    o is not None
                    and r["year_of_birth"] is not None
                    and o["year_of_birth"] is not None
                    and r["gender"] is not None
                    and o["gender"] is not None
                    and r["year_of_birth"] == o["year_of_birth"]
                    and r["gender"] == o["gender"]
                )

            if r["system_status"] == "ACTIVE" and nxt is not None and nxt["system_status"] in ("SUSPEND", "IDLE") and same(nxt):
                drop[i] = True
            if r["system_status"] == "SUSPEND" and prv is not None and prv["system_status"] == "ACTIVE" and same(prv):
                drop[i] = True
        rs = [r for r, d in zip(rs, drop) if not d]
        if lifecycle:
            deact = [r for r in rs if r["system_status"] == "DEACTIVATE"]
            years = [r["year_of_birth"] for r in deact if r["year_of_birth"] is not None]
            latest = max(years) if years else None
            kept = []
            for r in rs:
                if r["year_of_birth"] is None:
                    if not deact:
                        kept.append(r)
                elif latest is None or r["year_of_birth"] > latest:
                    kept.append(r)
            rs = kept
        if not rs:
            continue

        def rank(r):
            status = STATUS.get(r["system_status"], 0 if lifecycle else 5)
            complete = sum(r[c] is not None for c in FIELDS[1:])
            ties = tuple(_key(r[c], False) for c in ["gender", "year_of_birth", "system_status", "mobile_type", "value_segment"])
            return (status, -complete, ties)

        result.append(min(rs, key=rank))
    return result

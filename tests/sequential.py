"""A one-request-at-a-time model of the bulk changes, in plain Python.

It applies requests in ascending seq exactly as the entry API would, one by
one, so the set-based Spark operators can be compared with it.
"""

from __future__ import annotations

import json
import re

PARTY_TYPES = {"kunde", "lieferant", "beide"}
MISSING = object()


def parse(body):
    if body is None:
        return None
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def is_text(v):
    return isinstance(v, str)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def is_integer(v):
    return (isinstance(v, int) and not isinstance(v, bool)) or (isinstance(v, float) and v.is_integer())


def given(b, k):
    return b.get(k, None) is not None


def strip(s):
    return re.sub(r"^\s+|\s+$", "", s)


def one_per_seq(requests, entity, action):
    seen = {}
    for r in requests:
        if r["entity"] == entity and r["action"] == action and r["seq"] not in seen:
            seen[r["seq"]] = r
    return [seen[s] for s in sorted(seen)]


def party_errors(b):
    if b is None:
        return ["body"], None
    errors = []
    pt = b.get("party_type", MISSING)
    if not (is_text(pt) and pt in PARTY_TYPES):
        errors.append("party_type")
    email = b.get("email", MISSING)
    email_ok = is_text(email) and "@" in email
    if not email_ok:
        errors.append("email")

    def nonempty(k):
        return is_text(b.get(k)) and len(b.get(k)) > 0

    if not (nonempty("company") or (nonempty("first_name") and nonempty("last_name"))):
        errors.append("name")
    if "credit_limit" in b and not is_number(b["credit_limit"]):
        errors.append("credit_limit")
    return errors, (strip(email.lower()) if email_ok else None)


def insert_parties(requests, parties, term_ids):
    emails = {p["email"] for p in parties if p["email"] is not None}
    next_id = max([p["id"] for p in parties], default=0)
    out = {}
    for r in one_per_seq(requests, "party", "insert"):
        b = parse(r["body"])
        errors, email = party_errors(b)
        if not errors and given(b, "payment_term_id"):
            v = b["payment_term_id"]
            if not (is_integer(v) and int(v) in term_ids):
                errors = ["payment_term_id"]
        if errors:
            out[r["seq"]] = (None, "invalid")
        elif email in emails:
            out[r["seq"]] = (None, "conflict")
        else:
            next_id += 1
            emails.add(email)
            out[r["seq"]] = (next_id, "inserted")
    return out


def patch(requests, rows, entity, text_fields, typed, conflict_email=False):
    """typed: field -> predicate on a given value. Returns outcomes and the patched rows by id."""
    by_id = {r["id"]: dict(r) for r in rows}
    initial = {}
    for r in rows:
        if conflict_email and r.get("email") is not None:
            initial.setdefault(r["email"], set()).add(r["id"])
    set_for = {}
    out = {}
    for r in one_per_seq(requests, entity, "patch"):
        b = parse(r["body"])
        tid = r["target_id"]
        fields = (*text_fields, *typed)
        if (
            b is None
            or any(given(b, f) and not is_text(b[f]) for f in text_fields)
            or any(given(b, f) and not ok(b[f]) for f, ok in typed.items())
            or all(not given(b, f) for f in fields)
        ):
            out[r["seq"]] = "invalid"
            continue
        if tid not in by_id:
            out[r["seq"]] = "not_found"
            continue
        if conflict_email and given(b, "email"):
            e = b["email"]
            if initial.get(e, set()) - {tid} or set_for.get(e, tid) != tid:
                out[r["seq"]] = "conflict"
                continue
            set_for.setdefault(e, tid)
        for f in fields:
            if given(b, f):
                by_id[tid][f] = b[f]
        out[r["seq"]] = "updated"
    return out, by_id


def toggle(requests, parties, action, make_active):
    active = {p["id"]: p["active"] for p in parties}
    out = {}
    label = "reactivated" if make_active else "deactivated"
    for r in one_per_seq(requests, "party", action):
        tid = r["target_id"]
        if tid in active and active[tid] != make_active:
            active[tid] = make_active
            out[r["seq"]] = label
        else:
            out[r["seq"]] = "not_found"
    return out, active


def set_status(requests, docs, entity, statuses):
    status = {d["id"]: d["status"] for d in docs}
    out = {}
    for r in one_per_seq(requests, entity, "status"):
        b = parse(r["body"])
        if b is None or not (is_text(b.get("status")) and b["status"] in statuses):
            out[r["seq"]] = "invalid"
        elif r["target_id"] not in status:
            out[r["seq"]] = "not_found"
        else:
            status[r["target_id"]] = b["status"]
            out[r["seq"]] = "applied"
    return out, status


def create_docs(requests, docs, entity, party_col, default_type, codes, party_ids, term_ids, year):
    counters = {}
    pat = re.compile(r"[0-9]{4}-[0-9]+")
    for d in docs:
        t, no = d["doc_type"], d["doc_no"]
        if t is not None and no is not None and no.startswith(t + "-") and pat.fullmatch(no[len(t) + 1:]):
            counters[t] = max(counters.get(t, 0), int(no[len(t) + 6:]))
    next_id = max([d["id"] for d in docs], default=0)
    out = {}
    for r in one_per_seq(requests, entity, "create"):
        b = parse(r["body"])
        typ = (b.get("doc_type") if given(b, "doc_type") else default_type) if b is not None else None
        party = b.get(party_col) if b is not None else None
        if b is None or not is_integer(party) or not (is_text(typ) and typ in codes):
            out[r["seq"]] = (None, "invalid", None)
            continue
        term = b.get("payment_term_id")
        if int(party) not in party_ids or (term is not None and not (is_integer(term) and int(term) in term_ids)):
            out[r["seq"]] = (None, "not_found", None)
            continue
        next_id += 1
        counters[typ] = counters.get(typ, 0) + 1
        out[r["seq"]] = (next_id, "created", f"{typ}-{year}-{counters[typ]:04d}")
    return out


def cascade_delete(requests, parties, addresses, sides):
    """sides: list of (entity, docs, lines, party_col)."""
    present_parties = {p["id"] for p in parties}
    addr_owner = {a["id"]: a["party_id"] for a in addresses}
    docs = {e: {d["id"]: d for d in ds} for e, ds, _, _ in sides}
    party_col = {e: pc for e, _, _, pc in sides}
    line_ids = {e: {} for e, _, _, _ in sides}
    for e, _, lines, _ in sides:
        for line in lines:
            line_ids[e].setdefault(line["doc_id"], set()).add(line["id"])
    addr_ids = {}
    for a in addresses:
        addr_ids.setdefault(a["party_id"], set()).add(a["id"])
    seen = {}
    for r in requests:
        if r["action"] == "delete" and r["entity"] in ("party", *docs) and r["seq"] not in seen:
            seen[r["seq"]] = r
    out = {}
    for s in sorted(seen):
        r = seen[s]
        e, tid = r["entity"], r["target_id"]
        if e == "party":
            if tid not in present_parties:
                out[s] = ("not_found", 0)
                continue
            blocked = any(
                d[party_col[de]] == tid or addr_owner.get(d["delivery_address_id"]) == tid
                for de, ds in docs.items()
                for d in ds.values()
            )
            if blocked:
                out[s] = ("conflict", 0)
                continue
            present_parties.discard(tid)
            gone = addr_ids.pop(tid, set())
            for a in gone:
                addr_owner.pop(a, None)
            out[s] = ("deleted", len(gone))
        else:
            if tid not in docs[e]:
                out[s] = ("not_found", 0)
                continue
            if any(d["predecessor_id"] == tid for d in docs[e].values()):
                out[s] = ("conflict", 0)
                continue
            del docs[e][tid]
            out[s] = ("deleted", len(line_ids[e].get(tid, set())))
    return out


def apply_all(requests, tables, term_ids, codes, sides, year):
    """All kinds together, one request at a time in ascending seq; ``tables`` (lists of rows) are changed in place.

    sides: list of (entity, docs table, lines table, party column, default type, statuses). An email is taken
    once any party held it at the start or an earlier request gave it to one.
    Returns seq -> (outcome, id of the row that the request created or None).
    """
    rows = {name: {r["id"]: r for r in table} for name, table in tables.items() if not name.endswith("_lines")}
    emails = {}
    for p in rows["parties"].values():
        if p["email"] is not None:
            emails.setdefault(p["email"], set()).add(p["id"])
    next_id = {name: max(table, default=0) for name, table in rows.items()}
    counters = {}
    for entity, docs, *_ in sides:
        for d in rows[docs].values():
            match = re.fullmatch(r"([A-Z]+)-[0-9]{4}-([0-9]+)", d["doc_no"])
            if match and match[1] == d["doc_type"]:
                counters[entity, match[1]] = max(counters.get((entity, match[1]), 0), int(match[2]))

    def party(r, b):
        found = rows["parties"].get(r["target_id"])
        if r["action"] == "insert":
            errors, email = party_errors(b)
            if errors or (given(b, "payment_term_id") and b["payment_term_id"] not in term_ids):
                return "invalid", None
            if email in emails:
                return "conflict", None
            next_id["parties"] += 1
            emails[email] = {next_id["parties"]}
            new = {"id": next_id["parties"], "email": email, "active": True, "company": b.get("company")}
            rows["parties"][new["id"]] = new
            return "inserted", new["id"]
        if r["action"] == "patch":
            known = [k for k in ("company", "email") if b is not None and given(b, k)]
            if not known or not all(is_text(b[k]) for k in known):
                return "invalid", None
            if not found:
                return "not_found", None
            if "email" in known and emails.get(b["email"], {found["id"]}) != {found["id"]}:
                return "conflict", None
            if "email" in known:
                emails[b["email"]] = {found["id"]}
            found.update({k: b[k] for k in known})
            return "updated", None
        if r["action"] in ("deactivate", "reactivate"):
            wish = r["action"] == "reactivate"
            if not found or found["active"] == wish:
                return "not_found", None
            found["active"] = wish
            return ("reactivated" if wish else "deactivated"), None
        if not found:
            return "not_found", None
        own = {a["id"] for a in rows["addresses"].values() if a["party_id"] == found["id"]}
        if any(d[col] == found["id"] or d["delivery_address_id"] in own for _, docs, _, col, *_ in sides for d in rows[docs].values()):
            return "conflict", None
        del rows["parties"][found["id"]]
        for a in own:
            del rows["addresses"][a]
        return "deleted", None

    def document(r, b, docs, lines, col, default, statuses):
        found = rows[docs].get(r["target_id"])
        if r["action"] == "create":
            kind = b.get("doc_type") or default if b is not None else None
            if b is None or not is_integer(b.get(col)) or kind not in codes:
                return "invalid", None
            if b[col] not in rows["parties"]:
                return "not_found", None
            next_id[docs] += 1
            counters[r["entity"], kind] = counters.get((r["entity"], kind), 0) + 1
            number = f"{kind}-{year}-{counters[r['entity'], kind]:04d}"
            new = {"id": next_id[docs], col: b[col], "doc_type": kind, "status": "offen", "doc_no": number}
            rows[docs][new["id"]] = new | {"predecessor_id": None, "delivery_address_id": None}
            return "created", new["id"]
        if r["action"] == "status" and (b is None or b.get("status") not in statuses):
            return "invalid", None
        if not found:
            return "not_found", None
        if r["action"] == "status":
            found["status"] = b["status"]
            return "applied", None
        if any(d["predecessor_id"] == found["id"] for d in rows[docs].values()):
            return "conflict", None
        del rows[docs][found["id"]]
        tables[lines][:] = [line for line in tables[lines] if line["doc_id"] != found["id"]]
        return "deleted", None

    by_entity = {entity: rest for entity, *rest in sides}
    out = {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["seq"] not in out:
            own = by_entity.get(r["entity"])
            out[r["seq"]] = document(r, parse(r["body"]), *own) if own else party(r, parse(r["body"]))
    for name, table in rows.items():
        tables[name][:] = table.values()
    return out

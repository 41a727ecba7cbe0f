"""Set-based bulk changes: the write routes of the ERP application applied to whole request tables.

Each operator takes the change requests of one kind and returns the new
snapshot of the changed table(s) plus one outcome per request. Requests are
one per ``seq`` (replayed copies collapse) and the result equals applying them
one at a time in ascending ``seq``, whatever order they arrived in. Reasons
are tested in the order invalid, not_found, conflict.

Everything is expressed as joins and aggregations: "first request per key"
is a ``min(seq)`` aggregate, "later wins field by field" is ``max_by`` over the
requests that set the field, and new ids come from a distributed, gapless
numbering (:func:`kontor.functions.ordering.row_positions`).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor import schema as S
from kontor.functions.times import fixed_time
from kontor.functions import json_body as J
from kontor.functions.ordering import freeze, row_positions, with_totals
from kontor.operators.documents import counters
from kontor.operators.quality import PARTY_INSERT_KEYS, party_request_checks, requests_of
from kontor.session import new_run_folder
from kontor.sources.tables import SIDES, Side, Tables

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)
INVALID, NOT_FOUND, CONFLICT = "invalid", "not_found", "conflict"


class ChangeResult(NamedTuple):
    """New snapshots by table name, and one outcome row per request."""

    tables: dict[str, DataFrame]
    outcomes: DataFrame
    applied: tuple[str, ...]

    def rejected(self) -> DataFrame:
        """Requests that were not applied, with their reason."""
        return self.outcomes.filter(~F.col("outcome").isin(*self.applied)).withColumnRenamed("outcome", "reason")


def max_id(df: DataFrame) -> DataFrame:
    return df.agg(F.coalesce(F.max("id"), F.lit(0)).cast("long").alias("_max_id"))


def _outcome(*cases: tuple[Column, str], otherwise: str) -> Column:
    expr = None
    for cond, label in cases:
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(otherwise)


def _exists(requests: DataFrame, table: DataFrame, flag: str, extra: list[str] | None = None) -> DataFrame:
    """Left-join the target row's presence (and ``extra`` columns) onto each request."""
    cols = [F.col("id").alias("_tid"), F.lit(True).alias(flag)] + [F.col(c).alias(f"_t_{c}") for c in extra or []]
    found = table.select(*cols)
    joined = requests.join(found, requests["target_id"] == found["_tid"], "left").drop("_tid")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---- ids -------------------------------------------------------------------------------

def assign_ids(t: Tables) -> DataFrame:
    """Consecutive ids after the largest party id for the new-party requests, in seq order."""
    reqs = requests_of(t, "party", "insert").select("seq")
    numbered = row_positions(reqs, [F.col("seq")], "_pos")
    return with_totals(numbered, max_id(t.parties)).select(
        "seq", (F.col("_max_id") + F.col("_pos")).alias("new_id")
    )


# ---- parties ---------------------------------------------------------------------------

def insert_checks(t: Tables) -> DataFrame:
    """The new-party requests with their parsed body, the normalised ``email`` and ``_invalid``."""
    reqs = party_request_checks(J.with_parsed_body(requests_of(t, "party", "insert"), PARTY_INSERT_KEYS))
    terms = t.payment_terms.select(F.col("id").alias("_term"))
    term_id = J.as_type("payment_term_id", "bigint")
    reqs = reqs.withColumn("_term_given", J.given("payment_term_id")).withColumn(
        "_term_value", F.when(J.is_integer("payment_term_id"), term_id)
    )
    reqs = reqs.join(terms, reqs["_term_value"] == terms["_term"], "left")
    term_bad = F.col("_term_given") & F.col("_term").isNull()
    return reqs.withColumn("_invalid", ~F.col("valid") | term_bad)


def new_parties(inserted: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Party rows from checked requests that have a ``new_id``."""
    credit = F.when(J.present("credit_limit"), J.as_type("credit_limit", "decimal(12,2)")).otherwise(
        F.lit(5000).cast(S.MONEY)
    )
    return inserted.select(
        F.col("new_id").alias("id"),
        J.as_type("party_type", "string").alias("party_type"),
        F.lit(None).cast("string").alias("customer_no"),
        F.lit(None).cast("string").alias("supplier_no"),
        J.as_type("company", "string").alias("company"),
        J.as_type("first_name", "string").alias("first_name"),
        J.as_type("last_name", "string").alias("last_name"),
        "email",
        J.as_type("phone", "string").alias("phone"),
        F.lit(None).cast("string").alias("vat_id"),
        J.as_type("payment_term_id", "bigint").alias("payment_term_id"),
        credit.alias("credit_limit"),
        F.lit(True).alias("active"),
        F.lit(None).cast("string").alias("notes"),
        fixed_time(as_of).alias("created_at"),
    )


def insert_parties(t: Tables, as_of: dt.datetime = DEFAULT_AS_OF) -> ChangeResult:
    """Create parties from insert requests.

    invalid: a broken entry rule, or a payment term that is not an integer
    naming a term. conflict: the normalised email is held by any party (active
    or not) or was taken by an earlier request. The rest get consecutive ids.
    """
    reqs = freeze(insert_checks(t))
    held = t.parties.select(F.col("email").alias("_held")).filter(F.col("_held").isNotNull()).distinct()
    reqs = reqs.join(held, reqs["email"] == held["_held"], "left")
    candidates = reqs.filter(~F.col("_invalid") & F.col("_held").isNull())
    first = candidates.groupBy("email").agg(F.min("seq").alias("_first_seq"))
    reqs = reqs.join(first, "email", "left")
    winner = ~F.col("_invalid") & F.col("_held").isNull() & (F.col("seq") == F.col("_first_seq"))
    decided = reqs.withColumn(
        "outcome", _outcome((F.col("_invalid"), INVALID), (~winner, CONFLICT), otherwise="inserted")
    )

    inserted = decided.filter(F.col("outcome") == "inserted")
    numbered = with_totals(row_positions(inserted.select("seq", "_v", "_t_credit_limit", "email"), [F.col("seq")], "_pos"), max_id(t.parties))
    numbered = numbered.withColumn("new_id", F.col("_max_id") + F.col("_pos"))
    outcomes = decided.join(numbered.select("seq", "new_id"), "seq", "left").select(
        "seq", F.col("new_id").alias("target_id"), "outcome"
    )
    return ChangeResult({"parties": t.parties.unionByName(new_parties(numbered, as_of))}, outcomes, ("inserted",))


PARTY_TEXT_FIELDS = ("company", "first_name", "last_name", "email", "phone")


def _patch_checks(reqs: DataFrame, text_fields: tuple[str, ...], typed: dict[str, tuple[Column, Column]]) -> Column:
    """invalid when the body is no object, a given field has the wrong type, or nothing is given."""
    wrong = [J.given(f) & ~J.is_text(f) for f in text_fields]
    wrong += [J.given(f) & ~ok for f, (ok, _) in typed.items()]
    nothing = [~J.given(f) for f in (*text_fields, *typed)]
    any_wrong = wrong[0]
    for w in wrong[1:]:
        any_wrong = any_wrong | w
    all_missing = nothing[0]
    for n in nothing[1:]:
        all_missing = all_missing & n
    return ~J.is_object() | any_wrong | all_missing


def _latest_values(applied: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Per target, each field's value from the latest applied request that gives it."""
    aggs = [
        F.max_by(value, F.when(J.given(name), F.col("seq"))).alias(f"_new_{name}") for name, value in fields.items()
    ]
    return applied.groupBy("target_id").agg(*aggs)


def _apply_patch(table: DataFrame, latest: DataFrame, fields: list[str]) -> DataFrame:
    joined = table.join(latest, table["id"] == latest["target_id"], "left")
    cols = [
        F.coalesce(F.col(f"_new_{c}"), F.col(c)).cast(table.schema[c].dataType).alias(c) if c in fields else F.col(c)
        for c in table.columns
    ]
    return joined.select(*cols)


def _credit_limit() -> Column:
    return J.as_type("credit_limit", "decimal(12,2)")


def party_patch_checks(t: Tables) -> DataFrame:
    """The party patches with their parsed body, the ``_email`` they set and ``_invalid``."""
    reqs = J.with_parsed_body(requests_of(t, "party", "patch"), (*PARTY_TEXT_FIELDS, "credit_limit"))
    typed = {"credit_limit": (J.is_number("credit_limit"), _credit_limit())}
    reqs = reqs.withColumn("_invalid", _patch_checks(reqs, PARTY_TEXT_FIELDS, typed))
    return reqs.withColumn("_email", F.when(~F.col("_invalid") & J.is_text("email"), J.text("email")))


def with_party_patches(parties: DataFrame, applied: DataFrame) -> DataFrame:
    """``parties`` after the checked patches in ``applied``; later requests win per field."""
    fields = {f: J.text(f) for f in PARTY_TEXT_FIELDS} | {"credit_limit": _credit_limit()}
    return _apply_patch(parties, _latest_values(applied, fields), list(fields))


def patch_parties(t: Tables) -> ChangeResult:
    """Partial updates of parties; an absent or null field keeps its value, later requests win per field.

    conflict: the given email is held by another party when the job begins,
    or was set earlier in the job for another party.
    """
    reqs = freeze(_exists(party_patch_checks(t), t.parties, "_found"))

    holders = t.parties.select(F.col("id").alias("_holder"), F.col("email").alias("_held")).filter(F.col("_held").isNotNull())
    taken = (
        reqs.join(holders, reqs["_email"] == holders["_held"], "inner")
        .filter(F.col("_holder") != F.col("target_id"))
        .select("seq")
        .distinct()
        .withColumn("_held_by_other", F.lit(True))
    )
    reqs = reqs.join(taken, "seq", "left").withColumn("_held_by_other", F.coalesce("_held_by_other", F.lit(False)))
    setters = reqs.filter(~F.col("_invalid") & F.col("_found") & F.col("_email").isNotNull() & ~F.col("_held_by_other"))
    first_setter = setters.groupBy(F.col("_email").alias("_e")).agg(F.min_by("target_id", "seq").alias("_owner"))
    reqs = reqs.join(first_setter, reqs["_email"] == first_setter["_e"], "left")
    conflict = F.col("_email").isNotNull() & (
        F.col("_held_by_other") | (F.col("_owner").isNotNull() & (F.col("_owner") != F.col("target_id")))
    )
    decided = reqs.withColumn(
        "outcome",
        _outcome((F.col("_invalid"), INVALID), (~F.col("_found"), NOT_FOUND), (conflict, CONFLICT), otherwise="updated"),
    )
    new = with_party_patches(t.parties, decided.filter(F.col("outcome") == "updated"))
    return ChangeResult({"parties": new}, decided.select("seq", "target_id", "outcome"), ("updated",))


def _toggle_active(t: Tables, action: str, make_active: bool) -> ChangeResult:
    reqs = requests_of(t, "party", action)
    reqs = _exists(reqs, t.parties, "_found", ["active"])
    eligible = F.col("_found") & (F.col("_t_active") != F.lit(make_active))
    first = reqs.filter(eligible).groupBy("target_id").agg(F.min("seq").alias("_first"))
    reqs = reqs.join(first, "target_id", "left")
    label = "reactivated" if make_active else "deactivated"
    decided = reqs.withColumn(
        "outcome", _outcome((eligible & (F.col("seq") == F.col("_first")), label), otherwise=NOT_FOUND)
    )
    changed = decided.filter(F.col("outcome") == label).select(F.col("target_id").alias("_changed"))
    parties = t.parties.join(changed, t.parties["id"] == changed["_changed"], "left")
    parties = parties.withColumn(
        "active", F.when(F.col("_changed").isNotNull(), F.lit(make_active)).otherwise(F.col("active"))
    ).drop("_changed")
    return ChangeResult({"parties": parties}, decided.select("seq", "target_id", "outcome"), (label,))


def deactivate_parties(t: Tables) -> ChangeResult:
    """Soft-delete parties. An unknown, already inactive or repeated target is not_found."""
    return _toggle_active(t, "deactivate", make_active=False)


def reactivate_parties(t: Tables) -> ChangeResult:
    """Restore soft-deleted parties. An unknown, active or repeated target is not_found."""
    return _toggle_active(t, "reactivate", make_active=True)


# ---- articles --------------------------------------------------------------------------

def patch_articles(t: Tables) -> ChangeResult:
    """Partial updates of article name, prices and stock levels (absolute values, negatives allowed)."""
    reqs = J.with_parsed_body(
        requests_of(t, "article", "patch"), ("name", "sale_price", "cost_price", "stock", "min_stock")
    )

    def price(key: str) -> tuple[Column, Column]:
        value = J.as_type(key, "decimal(12,4)")
        return J.is_number(key) & value.isNotNull(), value

    def count(key: str) -> tuple[Column, Column]:
        value = J.as_type(key, "int")
        return J.is_integer(key) & value.isNotNull(), value

    typed = {"sale_price": price("sale_price"), "cost_price": price("cost_price"), "stock": count("stock"), "min_stock": count("min_stock")}
    reqs = reqs.withColumn("_invalid", _patch_checks(reqs, ("name",), typed))
    reqs = _exists(reqs, t.articles, "_found")
    decided = reqs.withColumn(
        "outcome", _outcome((F.col("_invalid"), INVALID), (~F.col("_found"), NOT_FOUND), otherwise="updated")
    )
    fields = {"name": J.text("name"), **{k: v for k, (_, v) in typed.items()}}
    latest = _latest_values(decided.filter(F.col("outcome") == "updated"), fields)
    new = _apply_patch(t.articles, latest, list(fields))
    return ChangeResult({"articles": new}, decided.select("seq", "target_id", "outcome"), ("updated",))


# ---- documents -------------------------------------------------------------------------

def create_checks(t: Tables, side: Side) -> DataFrame:
    """The new-document requests with ``_type``, ``_party`` and ``_term_value``, ``_invalid`` and ``_term_unknown``."""
    reqs = J.with_parsed_body(
        requests_of(t, side.entity, "create"), (side.party_col, "doc_type", "notes", "payment_term_id")
    )
    codes = t.doc_types.select(F.col("code").alias("_code"))
    doc_type = F.when(J.given("doc_type"), J.text("doc_type")).otherwise(F.lit(side.default_type))
    reqs = reqs.withColumn("_type", doc_type).withColumn(
        "_party", F.when(J.is_integer(side.party_col), J.as_type(side.party_col, "bigint"))
    )
    reqs = reqs.join(codes, reqs["_type"] == codes["_code"], "left")
    invalid = ~J.is_object() | F.col("_party").isNull() | F.col("_code").isNull()
    terms = t.payment_terms.select(F.col("id").alias("_term"))
    reqs = reqs.withColumn("_term_value", F.when(J.is_integer("payment_term_id"), J.as_type("payment_term_id", "bigint")))
    reqs = reqs.join(terms, reqs["_term_value"] == terms["_term"], "left")
    unknown = J.given("payment_term_id") & F.col("_term").isNull()
    return reqs.withColumns({"_invalid": invalid, "_term_unknown": unknown})


def numbered_docs(t: Tables, side: Side, created: DataFrame, as_of: dt.date) -> DataFrame:
    """Add ``_id`` and ``_doc_no`` to rows with ``seq`` and ``_type``, in seq order.

    The counter continues the side's highest counter for the type (see
    :func:`kontor.operators.documents.counters`) and never restarts per year.
    """
    docs = side.docs_of(t)
    by_type = row_positions(created, [F.col("_type"), F.col("seq")], "_tpos")
    first_pos = by_type.groupBy("_type").agg(F.min("_tpos").alias("_tfirst"))
    used = counters(t, side).groupBy(F.col("doc_type").alias("_type")).agg(F.max("counter").alias("_used"))
    typed = (
        by_type.join(first_pos, "_type")
        .join(used, "_type", "left")
        .withColumn("_counter", F.coalesce("_used", F.lit(0)) + F.col("_tpos") - F.col("_tfirst") + 1)
    )
    numbered = with_totals(row_positions(typed, [F.col("seq")], "_pos"), max_id(docs))
    year = str(as_of.year)
    return numbered.withColumn("_id", F.col("_max_id") + F.col("_pos")).withColumn(
        "_doc_no", F.concat(F.col("_type"), F.lit(f"-{year}-"), F.format_string("%04d", F.col("_counter")))
    )


def new_docs(t: Tables, side: Side, numbered: DataFrame, as_of: dt.date, **more: Column) -> DataFrame:
    """Header rows from numbered rows: open, dated ``as_of``, with zero amounts, unless ``more`` gives other values."""
    zero = F.lit(0).cast(S.MONEY)
    values = {
        "id": F.col("_id"),
        "doc_no": F.col("_doc_no"),
        "doc_type": F.col("_type"),
        side.party_col: F.col("_party"),
        "doc_date": F.lit(as_of).cast("date"),
        "status": F.lit(S.OPEN),
        "net_amount": zero,
        "vat_amount": zero,
        "gross_amount": zero,
        "created_at": fixed_time(dt.datetime.combine(as_of, dt.time())),
    } | more
    return numbered.select(
        *[
            (values[f.name] if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in side.docs_of(t).schema.fields
        ]
    )


def requested_docs(t: Tables, side: Side, numbered: DataFrame, as_of: dt.date) -> DataFrame:
    """Header rows from numbered requests for new documents."""
    given = {"payment_term_id": F.col("_term_value"), "notes": J.as_type("notes", "string"), "created_by": F.col("user_name")}
    return new_docs(t, side, numbered, as_of, **given)


def create_docs(t: Tables, side: Side, as_of: dt.date = DEFAULT_AS_OF.date()) -> ChangeResult:
    """Create document headers with generated numbers TYPE-YEAR-counter (at least four digits).

    New documents are open, dated ``as_of``, with zero amounts and no lines.
    """
    reqs, parties = create_checks(t, side), t.parties.select(F.col("id").alias("_pid"))
    reqs = reqs.join(parties, reqs["_party"] == parties["_pid"], "left")
    not_found = F.col("_pid").isNull() | F.col("_term_unknown")
    decided = freeze(
        reqs.withColumn("outcome", _outcome((F.col("_invalid"), INVALID), (not_found, NOT_FOUND), otherwise="created"))
    )
    created = decided.filter(F.col("outcome") == "created").select("seq", "_type", "_party", "_term_value", "_v", "user_name")
    numbered = numbered_docs(t, side, created, as_of)
    outcomes = decided.select("seq", "outcome").join(numbered.select("seq", "_id", "_doc_no"), "seq", "left").select(
        "seq", F.col("_id").alias("target_id"), "outcome", F.col("_doc_no").alias("doc_no")
    )
    return ChangeResult({side.docs: side.docs_of(t).unionByName(requested_docs(t, side, numbered, as_of))}, outcomes, ("created",))


def status_checks(t: Tables, side: Side) -> DataFrame:
    """The status requests with the ``_status`` they ask for and ``_invalid``."""
    reqs = J.with_parsed_body(requests_of(t, side.entity, "status"), ("status",))
    reqs = reqs.withColumn("_status", J.text("status"))
    return reqs.withColumn("_invalid", ~J.is_object() | ~F.coalesce(F.col("_status").isin(*side.statuses), F.lit(False)))


def with_statuses(docs: DataFrame, applied: DataFrame) -> DataFrame:
    """``docs`` after the checked status requests in ``applied``; the highest seq per document wins."""
    latest = applied.groupBy("target_id").agg(F.max_by("_status", "seq").alias("_new_status"))
    return docs.join(latest, docs["id"] == latest["target_id"], "left").select(
        *[F.coalesce("_new_status", "status").alias("status") if c == "status" else F.col(c) for c in docs.columns]
    )


def set_status(t: Tables, side: Side) -> ChangeResult:
    """Set document statuses; the valid request with the highest seq per document wins.

    Any status may follow any other; nothing but the status changes.
    """
    docs = side.docs_of(t)
    checked = status_checks(t, side).select("seq", "target_id", "_status", "_invalid")
    # Written first, so that Spark knows how few they are: it then need not move all documents to join them.
    folder = new_run_folder(t.spark, "status_requests")
    checked.write.parquet(folder)
    reqs = t.spark.read.schema(checked.schema).parquet(folder)
    named = docs.join(reqs, docs["id"] == reqs["target_id"], "left_semi")
    decided = _exists(reqs, named, "_found").withColumn(
        "outcome", _outcome((F.col("_invalid"), INVALID), (~F.col("_found"), NOT_FOUND), otherwise="applied")
    )
    new = with_statuses(docs, reqs.filter(~F.col("_invalid")))  # requests for unknown documents meet none
    return ChangeResult({side.docs: new}, decided.select("seq", "target_id", "outcome"), ("applied",))


# ---- deletes ---------------------------------------------------------------------------

KEY = ["entity", "id"]
BLOCKER = ["blocker_entity", "blocker"]


def deletion_blockers(t: Tables, targets: DataFrame) -> DataFrame:
    """What keeps the rows in ``targets`` (entity, id) from being deleted: entity, id, blocker_entity, blocker.

    A document is kept by the documents that name it as predecessor, a party by those that name it or
    one of its addresses. Blockers that are no targets themselves stay in any case; they are one row with a NULL
    blocker for each target, however many there are.
    """
    parties = targets.filter(F.col("entity") == "party").select(F.col("id").alias("party_id"))
    addresses = t.addresses.join(parties, "party_id", "left_semi").select(F.col("id").alias("delivery_address_id"), "party_id")
    found = None
    for side in SIDES:
        docs = side.docs_of(t).select(
            F.col("id").alias("blocker"), F.col(side.party_col).alias("party_id"), "delivery_address_id", "predecessor_id"
        )
        own = targets.filter(F.col("entity") == side.entity).select(F.col("id").alias("predecessor_id"))
        for entity, named, key in (
            (side.entity, docs.join(own, "predecessor_id", "left_semi"), "predecessor_id"),
            ("party", docs.join(parties, "party_id", "left_semi"), "party_id"),
            ("party", docs.drop("party_id").join(addresses, "delivery_address_id"), "party_id"),
        ):
            part = named.select(F.lit(entity).alias("entity"), F.col(key).alias("id"), F.lit(side.entity).alias("blocker_entity"), "blocker")
            found = part if found is None else found.unionByName(part)
    asked = targets.select(F.col("entity").alias("blocker_entity"), F.col("id").alias("blocker"), F.lit(True).alias("_asked"))
    found = found.join(asked, BLOCKER, "left")
    return found.select(*KEY, *[F.when(F.col("_asked"), F.col(c)).alias(c) for c in BLOCKER]).distinct()


def _deletion_times(requests: DataFrame, targets: DataFrame, blockers: DataFrame) -> DataFrame:
    """(entity, id, del_seq) of every target that is deleted.

    A row is deleted by the first of its requests after all its blockers have gone. So each round settles
    the targets without blockers and takes them off the lists of the others. Only targets that still wait are
    carried on. What waits in the end has a blocker that stays, or lies on or behind a loop, and is never deleted.
    """
    hopeless = blockers.filter(F.col("blocker").isNull()).select(*KEY)
    pending = targets.join(hopeless, KEY, "left_anti").withColumn("_after", F.lit(None).cast("long"))
    waiting = freeze(blockers.join(hopeless, KEY, "left_anti"))
    times = None
    while True:
        ready = pending.join(waiting, KEY, "left_anti")
        gone = freeze(
            ready.join(requests.withColumnRenamed("target_id", "id"), KEY)
            .filter(F.col("_after").isNull() | (F.col("seq") > F.col("_after")))
            .groupBy(*KEY)
            .agg(F.min("seq").alias("del_seq"))
        )
        times = gone if times is None else times.unionByName(gone)
        freed = waiting.join(gone.toDF(*BLOCKER, "_gone"), BLOCKER)
        if freed.isEmpty():
            return times
        latest = freed.groupBy(*KEY).agg(F.max("_gone").alias("_gone"))
        pending = freeze(
            pending.join(waiting, KEY, "left_semi").join(latest, KEY, "left").select(*KEY, F.greatest("_after", "_gone").alias("_after"))
        )
        waiting = freeze(waiting.join(gone.toDF(*BLOCKER, "_gone"), BLOCKER, "left_anti"))


def present_targets(t: Tables, requests: DataFrame) -> DataFrame:
    """(entity, id) of the parties and documents that ``requests`` name and that exist."""
    named = requests.select("entity", F.col("target_id").alias("id")).distinct()
    tables = {"party": t.parties} | {side.entity: side.docs_of(t) for side in SIDES}
    found = [named.filter(F.col("entity") == e).join(table.select("id"), "id", "left_semi").select(*KEY) for e, table in tables.items()]
    return reduce(DataFrame.unionByName, found)


def without_deleted(t: Tables, gone: DataFrame) -> dict[str, DataFrame]:
    """The tables without the parties and documents in ``gone`` (entity, id) and without their addresses and lines."""
    def left(table: DataFrame, entity: str, key: str) -> DataFrame:
        return table.join(gone.filter(F.col("entity") == entity).select(F.col("id").alias(key)), key, "left_anti").select(*table.columns)

    tables = {"parties": left(t.parties, "party", "id"), "addresses": left(t.addresses, "party", "party_id")}
    for side in SIDES:
        tables[side.docs] = left(side.docs_of(t), side.entity, "id")
        tables[side.lines] = left(side.lines_of(t), side.entity, "doc_id")
    return tables


def cascade_delete(t: Tables) -> ChangeResult:
    """Delete parties (with their addresses) and documents (with their lines), in seq order.

    not_found: the target is absent or already deleted by an earlier request.
    A party is a conflict while a document still present names it or one of
    its addresses; a document while a document still present names it as
    predecessor. Each header table is read once to find these.
    """
    reqs = freeze(
        t.change_requests.filter((F.col("action") == "delete") & F.col("entity").isin("party", *[s.entity for s in SIDES]))
        .dropDuplicates(["seq"])
        .select("seq", "entity", "target_id")
    )
    targets = freeze(present_targets(t, reqs))
    times = freeze(_deletion_times(reqs, targets, freeze(deletion_blockers(t, targets))))

    children = t.addresses.select(F.lit("party").alias("entity"), F.col("party_id").alias("id"), F.col("id").alias("child"))
    for side in SIDES:
        lines = side.lines_of(t).select(F.lit(side.entity).alias("entity"), F.col("doc_id").alias("id"), F.col("id").alias("child"))
        children = children.unionByName(lines)
    counts = children.join(times, KEY, "left_semi").groupBy(*KEY).agg(F.countDistinct("child").alias("_children"))
    known = targets.join(times, KEY, "left").join(counts, KEY, "left").select(
        "entity", F.col("id").alias("target_id"), "del_seq", "_children", F.lit(True).alias("_exists")
    )
    decided = reqs.join(known, ["entity", "target_id"], "left").withColumn(
        "outcome",
        _outcome(
            (F.col("_exists").isNull(), NOT_FOUND),
            (F.col("del_seq").isNull() | (F.col("seq") < F.col("del_seq")), CONFLICT),
            (F.col("seq") == F.col("del_seq"), "deleted"),
            otherwise=NOT_FOUND,
        ),
    )
    removed = F.when(F.col("outcome") == "deleted", F.coalesce("_children", F.lit(0))).otherwise(F.lit(0)).cast("long")
    outcomes = decided.select("seq", "entity", "target_id", "outcome", removed.alias("removed_children"))
    return ChangeResult(without_deleted(t, times), outcomes, ("deleted",))


# Reference SQL (DuckDB dialect) for the outcomes of the simpler changes, over the tables as views.

ASSIGN_IDS_SQL = """
SELECT seq, (SELECT coalesce(max(id), 0) FROM parties) + row_number() OVER (ORDER BY seq) AS new_id
FROM (SELECT DISTINCT seq FROM change_requests WHERE entity = 'party' AND action = 'insert')
"""


def _status_sql(entity: str, docs: str, statuses: tuple[str, ...]) -> str:
    allowed = ", ".join(f"'{s}'" for s in statuses)
    return f"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq, target_id, CASE WHEN json_valid(body) THEN body END AS body
  FROM change_requests WHERE entity = '{entity}' AND action = 'status'
)
SELECT seq, target_id,
       CASE WHEN NOT coalesce(json_type(body) = 'OBJECT', false)
              OR NOT coalesce(json_type(body, '$.status') = 'VARCHAR'
                              AND json_extract_string(body, '$.status') IN ({allowed}), false) THEN 'invalid'
            WHEN target_id NOT IN (SELECT id FROM {docs}) OR target_id IS NULL THEN 'not_found'
            ELSE 'applied' END AS outcome
FROM r
"""


SET_PURCHASE_STATUS_SQL = _status_sql("purchase_doc", "purchase_docs", tuple(S.PURCHASE_STATUSES))
SET_SALES_STATUS_SQL = _status_sql("sales_doc", "sales_docs", tuple(S.SALES_STATUSES))


def _toggle_sql(action: str, make_active: bool, label: str) -> str:
    wrong = "false" if make_active else "true"
    return f"""
WITH r AS (SELECT DISTINCT seq, target_id FROM change_requests WHERE entity = 'party' AND action = '{action}'),
e AS (SELECT r.seq, r.target_id, p.id IS NOT NULL AND p.active = {wrong} AS eligible
      FROM r LEFT JOIN parties p ON p.id = r.target_id),
f AS (SELECT target_id, min(seq) AS first_seq FROM e WHERE eligible GROUP BY 1)
SELECT e.seq, e.target_id, CASE WHEN e.eligible AND e.seq = f.first_seq THEN '{label}' ELSE 'not_found' END AS outcome
FROM e LEFT JOIN f ON f.target_id = e.target_id
"""


DEACTIVATE_PARTIES_SQL = _toggle_sql("deactivate", False, "deactivated")
REACTIVATE_PARTIES_SQL = _toggle_sql("reactivate", True, "reactivated")

_JSON_INTEGER = "({t} IN ('BIGINT', 'UBIGINT') OR ({t} = 'DOUBLE' AND {v}::DOUBLE = floor({v}::DOUBLE)))"


def _given(t: str) -> str:
    return f"({t} IS NOT NULL AND {t} <> 'NULL')"


PATCH_ARTICLES_SQL = f"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq, target_id, CASE WHEN json_valid(body) THEN body END AS b
  FROM change_requests WHERE entity = 'article' AND action = 'patch'
), f AS (
  SELECT seq, target_id, coalesce(json_type(b) = 'OBJECT', false) AS obj,
         json_type(b, '$.name') AS t_name,
         json_type(b, '$.sale_price') AS t_sp, json_extract(b, '$.sale_price') AS v_sp,
         json_type(b, '$.cost_price') AS t_cp, json_extract(b, '$.cost_price') AS v_cp,
         json_type(b, '$.stock') AS t_st, json_extract(b, '$.stock') AS v_st,
         json_type(b, '$.min_stock') AS t_ms, json_extract(b, '$.min_stock') AS v_ms
  FROM r
), c AS (
  SELECT seq, target_id,
    NOT obj
    OR ({_given('t_name')} AND t_name <> 'VARCHAR')
    OR ({_given('t_sp')} AND NOT (t_sp IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(round(v_sp::DOUBLE, 4)) < 1e8))
    OR ({_given('t_cp')} AND NOT (t_cp IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND abs(round(v_cp::DOUBLE, 4)) < 1e8))
    OR ({_given('t_st')} AND NOT ({_JSON_INTEGER.format(t='t_st', v='v_st')} AND v_st::DOUBLE BETWEEN -2147483648 AND 2147483647))
    OR ({_given('t_ms')} AND NOT ({_JSON_INTEGER.format(t='t_ms', v='v_ms')} AND v_ms::DOUBLE BETWEEN -2147483648 AND 2147483647))
    OR NOT ({_given('t_name')} OR {_given('t_sp')} OR {_given('t_cp')} OR {_given('t_st')} OR {_given('t_ms')}) AS invalid
  FROM f
)
SELECT seq, target_id,
       CASE WHEN invalid THEN 'invalid'
            WHEN target_id IS NULL OR target_id NOT IN (SELECT id FROM articles) THEN 'not_found'
            ELSE 'updated' END AS outcome
FROM c
"""


def _insert_parties_sql() -> str:
    from kontor.operators.quality import VALIDATE_PARTY_REQUESTS_SQL

    return f"""
WITH v AS ({VALIDATE_PARTY_REQUESTS_SQL}),
r AS (
  SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS b
  FROM change_requests WHERE entity = 'party' AND action = 'insert'
), t AS (
  SELECT seq, json_type(b, '$.payment_term_id') AS tt, json_extract(b, '$.payment_term_id') AS tv FROM r
), c AS (
  SELECT v.seq, v.email,
         NOT v.valid OR ({_given('tt')} AND NOT coalesce({_JSON_INTEGER.format(t='tt', v='tv')}
             AND tv::DOUBLE IN (SELECT id FROM payment_terms), false)) AS invalid
  FROM v JOIN t USING (seq)
), k AS (
  SELECT c.*, NOT invalid AND email NOT IN (SELECT email FROM parties WHERE email IS NOT NULL) AS candidate FROM c
), w AS (
  SELECT k.*, candidate AND seq = min(CASE WHEN candidate THEN seq END) OVER (PARTITION BY email) AS winner FROM k
)
SELECT seq,
       CASE WHEN winner THEN (SELECT coalesce(max(id), 0) FROM parties)
            + sum(CASE WHEN winner THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) END AS target_id,
       CASE WHEN invalid THEN 'invalid' WHEN winner THEN 'inserted' ELSE 'conflict' END AS outcome
FROM w
"""


INSERT_PARTIES_SQL = _insert_parties_sql()


def _create_docs_sql(entity: str, docs: str, party_col: str, default_type: str, year: int = 2026) -> str:
    party_int = _JSON_INTEGER.format(t="tp", v="vp")
    term_int = _JSON_INTEGER.format(t="tt", v="tv")
    return f"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS b
  FROM change_requests WHERE entity = '{entity}' AND action = 'create'
), f AS (
  SELECT seq, coalesce(json_type(b) = 'OBJECT', false) AS obj,
         json_type(b, '$.{party_col}') AS tp, json_extract(b, '$.{party_col}') AS vp,
         CASE WHEN {_given("json_type(b, '$.doc_type')")}
              THEN CASE WHEN json_type(b, '$.doc_type') = 'VARCHAR' THEN json_extract_string(b, '$.doc_type') END
              ELSE '{default_type}' END AS typ,
         json_type(b, '$.payment_term_id') AS tt, json_extract(b, '$.payment_term_id') AS tv
  FROM r
), c AS (
  SELECT seq, typ,
         NOT obj OR NOT coalesce({party_int}, false) OR NOT coalesce(typ IN (SELECT code FROM doc_types), false) AS invalid,
         NOT coalesce(vp::DOUBLE IN (SELECT id FROM parties), false)
           OR ({_given('tt')} AND NOT coalesce({term_int} AND tv::DOUBLE IN (SELECT id FROM payment_terms), false)) AS nf
  FROM f
), used AS (
  SELECT doc_type, max(TRY_CAST(substr(doc_no, length(doc_type) + 7) AS BIGINT)) AS m
  FROM {docs}
  WHERE starts_with(doc_no, doc_type || '-') AND regexp_full_match(substr(doc_no, length(doc_type) + 2), '[0-9]{{4}}-[0-9]+')
  GROUP BY 1
), k AS (
  SELECT c.*, CASE WHEN invalid THEN 'invalid' WHEN nf THEN 'not_found' ELSE 'created' END AS outcome FROM c
)
SELECT seq,
       CASE WHEN outcome = 'created' THEN (SELECT coalesce(max(id), 0) FROM {docs})
            + sum(CASE WHEN outcome = 'created' THEN 1 ELSE 0 END) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING) END AS target_id,
       outcome,
       CASE WHEN outcome = 'created' THEN typ || '-{year}-' || printf('%04d',
            coalesce((SELECT m FROM used WHERE used.doc_type = k.typ), 0)
            + sum(CASE WHEN outcome = 'created' THEN 1 ELSE 0 END) OVER (PARTITION BY typ ORDER BY seq ROWS UNBOUNDED PRECEDING)) END AS doc_no
FROM k
"""


CREATE_PURCHASE_DOCS_SQL = _create_docs_sql("purchase_doc", "purchase_docs", "supplier_id", "BES")
CREATE_SALES_DOCS_SQL = _create_docs_sql("sales_doc", "sales_docs", "customer_id", "ANG")


def _patch_parties_sql() -> str:
    texts = ["company", "first_name", "last_name", "email", "phone"]
    type_cols = ",\n         ".join(f"json_type(b, '$.{k}') AS t_{k}" for k in texts + ["credit_limit"])
    wrong = " OR ".join(f"({_given(f't_{k}')} AND t_{k} <> 'VARCHAR')" for k in texts)
    nothing = " AND ".join(f"NOT {_given(f't_{k}')}" for k in texts + ["credit_limit"])
    return f"""
WITH r AS (
  SELECT DISTINCT ON (seq) seq, target_id, CASE WHEN json_valid(body) THEN body END AS b
  FROM change_requests WHERE entity = 'party' AND action = 'patch'
), f AS (
  SELECT seq, target_id, coalesce(json_type(b) = 'OBJECT', false) AS obj,
         {type_cols},
         json_extract_string(b, '$.email') AS v_email
  FROM r
), c AS (
  SELECT seq, target_id,
         NOT obj OR {wrong}
         OR ({_given('t_credit_limit')} AND t_credit_limit NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
         OR ({nothing}) AS invalid,
         coalesce(target_id IN (SELECT id FROM parties), false) AS found,
         CASE WHEN t_email = 'VARCHAR' THEN v_email END AS email
  FROM f
), h AS (
  SELECT c.*, NOT invalid AND email IS NOT NULL
         AND EXISTS (SELECT 1 FROM parties p WHERE p.email = c.email AND p.id <> c.target_id) AS held_by_other
  FROM c
), o AS (
  SELECT email, arg_min(target_id, seq) AS owner
  FROM h WHERE NOT invalid AND found AND email IS NOT NULL AND NOT held_by_other GROUP BY email
)
SELECT h.seq, h.target_id,
       CASE WHEN invalid THEN 'invalid' WHEN NOT found THEN 'not_found'
            WHEN h.email IS NOT NULL AND (held_by_other OR o.owner <> h.target_id) THEN 'conflict'
            ELSE 'updated' END AS outcome
FROM h LEFT JOIN o ON o.email = h.email
"""


PATCH_PARTIES_SQL = _patch_parties_sql()

"""The daily change batch: every kind of change request applied to the ERP tables, in request order.

Each request is judged against the tables as the requests with a lower seq left them, whatever their
kind: a party created in the morning can be patched and deleted the same day, and a document cannot get a
status after its deletion. The rules and reasons are those of :mod:`kontor.operators.changes`. An email is
taken for the whole batch once any party held it at its start or an earlier request gave it to one.

The outcome of a request depends on earlier ones only through a few facts: when its rows came into being
and went, who took an email first, and which documents still name a party. So all requests are judged at
once, against the outcomes that the last round found, until a round changes nothing. An outcome is right
once the earlier ones that it depends on are, so the result equals judging one by one, and there are about as many rounds
as the longest chain of requests that decide about each other. The rounds work on the requests alone; each table
is read once before to find what the requests refer to, and once after to write its new snapshot.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kontor.functions.ordering import freeze, row_positions
from kontor.operators import changes as C
from kontor.operators.quality import requests_of
from kontor.plans.concurrent import run_all
from kontor.plans.snapshots import write_table
from kontor.sources.tables import SIDES, Tables

REJECTED = (C.INVALID, C.NOT_FOUND, C.CONFLICT)
APPLIED = {
    "insert": "inserted", "patch": "updated", "deactivate": "deactivated", "reactivate": "reactivated",
    "create": "created", "status": "applied", "delete": "deleted",
}
KINDS = [("party", a) for a in ("insert", "patch", "deactivate", "reactivate", "delete")] + [("article", "patch")] + [
    (side.entity, a) for side in SIDES for a in ("create", "status", "delete")
]
NEVER = (1 << 63) - 1  # the seq at which a row goes that stays
REQUEST = "seq long, entity string, action string, target_id long, invalid boolean, unknown boolean, party_id long, email string"


def _yes(flag: str | Column) -> Column:
    return F.coalesce(flag, F.lit(False))


def _checked_requests(t: Tables) -> DataFrame:
    """All requests with what their own content and the fixed tables say about them: see ``REQUEST``.

    ``party_id`` is the party of a new document and ``email`` the one that the request gives to a party.
    Requests of an unknown kind are invalid.
    """
    articles = C.patch_articles(t).outcomes.select("seq", "outcome")
    checks = [
        C.insert_checks(t).select("seq", F.col("_invalid").alias("invalid"), "email"),
        C.party_patch_checks(t).select("seq", F.col("_invalid").alias("invalid"), F.col("_email").alias("email")),
        articles.select("seq", (F.col("outcome") == C.INVALID).alias("invalid"), (F.col("outcome") == C.NOT_FOUND).alias("unknown")),
    ]
    for side in SIDES:
        checks.append(C.create_checks(t, side).select(
            "seq", F.col("_invalid").alias("invalid"), F.col("_term_unknown").alias("unknown"), F.col("_party").alias("party_id")
        ))
        checks.append(C.status_checks(t, side).select("seq", F.col("_invalid").alias("invalid")))
    checked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), checks)
    known = reduce(Column.__or__, [(F.col("entity") == e) & (F.col("action") == a) for e, a in KINDS])
    requests = t.change_requests.dropDuplicates(["seq"]).select("seq", "entity", "action", "target_id")
    return requests.join(checked, "seq", "left").select(
        *requests.columns, (_yes("invalid") | ~_yes(known)).alias("invalid"), _yes("unknown").alias("unknown"), "party_id", "email"
    ).to(t.spark.createDataFrame([], REQUEST).schema)


def _activity_before(t: Tables) -> DataFrame:
    """For each request about a party's activity the one before it for the same party: seq, prev_seq, prev_wish.

    Such a request leaves the party as it asks for, whether it changed anything or not. The previous one is found without
    bringing a party's requests together: they are numbered by party and seq, and joined to the number before.
    """
    requests = requests_of(t, "party", "deactivate").unionByName(requests_of(t, "party", "reactivate"))
    requests = requests.select("seq", "target_id", (F.col("action") == "reactivate").alias("wish"))
    numbered = row_positions(requests, [F.col("target_id").asc_nulls_first(), F.col("seq")], "at")
    before = numbered.select((F.col("at") + 1).alias("at"), *[F.col(c).alias(f"prev_{c}") for c in ("seq", "target_id", "wish")])
    return numbered.join(before, "at").filter("target_id = prev_target_id").select("seq", "prev_seq", "prev_wish")


def _facts(t: Tables, requests: DataFrame) -> DataFrame:
    """``requests`` with what the tables say about them before the batch."""
    present = C.present_targets(t, requests).select("entity", F.col("id").alias("target_id"), F.lit(True).alias("present"))
    parties = t.parties.select(F.col("id").alias("target_id"), F.lit("party").alias("entity"), "active")
    clients = t.parties.select(F.col("id").alias("party_id"), F.lit(True).alias("party_present"))
    holders = t.parties.join(requests.select("email").distinct(), "email", "left_semi").groupBy("email").agg(
        F.min("id").alias("holder"), (F.count(F.lit(1)) > 1).alias("shared")
    )
    joined = (
        requests.join(present, ["entity", "target_id"], "left")
        .join(parties, ["entity", "target_id"], "left")
        .join(clients, "party_id", "left")
        .join(holders, "email", "left")
        .join(_activity_before(t), "seq", "left")
    )
    return joined.withColumns({c: _yes(c) for c in ("present", "party_present", "shared")})


def _judge(facts: DataFrame, blockers: DataFrame, before: DataFrame) -> DataFrame:
    """The outcome of every request, given the outcomes and new ids in ``before``."""
    applied = before.filter(~F.col("outcome").isin(*REJECTED))
    born = applied.filter("new_id is not null").select("entity", F.col("new_id").alias("id"), F.col("seq").alias("born"), "party_id")
    gone = applied.filter("action = 'delete'").groupBy("entity", F.col("target_id").alias("id")).agg(F.min("seq").alias("gone"))
    life = born.join(gone, C.KEY, "full").select(*C.KEY, "born", "party_id", F.coalesce("gone", F.lit(NEVER)).alias("gone"))

    own = life.select("entity", F.col("id").alias("target_id"), "born", "gone")
    client = life.filter("entity = 'party'").select(F.col("id").alias("party_id"), F.col("born").alias("party_born"), F.col("gone").alias("party_gone"))
    r = facts.join(own, ["entity", "target_id"], "left").join(client, "party_id", "left")
    r = r.join(before.select("seq", F.col("new_id").alias("last_id")), "seq")

    def alive(present: str, born: str, gone: str) -> Column:
        return (F.col(present) | _yes(F.col(born) < F.col("seq"))) & (F.coalesce(gone, F.lit(NEVER)) >= F.col("seq"))

    r = r.withColumn("alive", alive("present", "born", "gone"))

    # emails that nobody held go to the first who asks for them
    takes = r.filter("email is not null and not invalid and holder is null and (action = 'insert' or alive)")
    owner = F.coalesce(F.when(F.col("action") == "insert", F.col("last_id")), F.col("target_id"))
    first = takes.groupBy("email").agg(F.min("seq").alias("taken_at"), F.min_by(F.coalesce(owner, F.lit(-1)), "seq").alias("owner"))
    r = r.join(first, "email", "left")
    taken = F.col("holder").isNotNull() | _yes(F.col("taken_at") < F.col("seq"))
    others = F.when(F.col("holder").isNotNull(), F.col("shared") | (F.col("holder") != F.col("target_id"))).otherwise(
        _yes(F.col("taken_at") < F.col("seq")) & (F.col("owner") != F.col("target_id"))
    )

    # rows that were there before the batch and keep a target: until when the last of them stays
    stays = blockers.join(gone.toDF(*C.BLOCKER, "blocker_gone"), C.BLOCKER, "left").groupBy(*C.KEY).agg(
        F.max(F.coalesce("blocker_gone", F.lit(NEVER))).alias("kept_until")
    )
    r = r.join(stays.withColumnRenamed("id", "target_id"), ["entity", "target_id"], "left")
    # new documents of a party: those that stay count from the first on, the others while they exist
    named = life.filter("party_id is not null").select(F.col("party_id").alias("target_id"), F.lit("party").alias("entity"), "born", "gone")
    lasting = named.filter(F.col("gone") == NEVER).groupBy("entity", "target_id").agg(F.min("born").alias("kept_from"))
    deletes = facts.filter("action = 'delete' and entity = 'party'").select("entity", "target_id", "seq")
    passing = deletes.join(named.filter(F.col("gone") < NEVER), ["entity", "target_id"]).filter("born < seq and gone > seq")
    r = r.join(lasting, ["entity", "target_id"], "left").join(passing.select("seq").distinct().withColumn("kept", F.lit(True)), "seq", "left")
    kept = _yes(F.col("kept_until") >= F.col("seq")) | _yes(F.col("kept_from") < F.col("seq")) | _yes("kept")

    was_active = F.when(F.col("prev_seq") > F.coalesce("born", F.lit(-1)), F.col("prev_wish")).otherwise(F.coalesce("active", F.lit(True)))
    action = F.col("action")
    missing = (
        F.when(action == "insert", F.lit(False))
        .when(action == "create", F.col("unknown") | ~alive("party_present", "party_born", "party_gone"))
        .when(F.col("entity") == "article", F.col("unknown"))
        .when(action.isin("deactivate", "reactivate"), ~F.col("alive") | (was_active == (action == "reactivate")))
        .otherwise(~F.col("alive"))
    )
    conflict = F.when(action == "insert", taken).when(action == "patch", F.col("email").isNotNull() & others).when(action == "delete", kept)
    done = F.element_at(F.create_map(*[F.lit(x) for pair in APPLIED.items() for x in pair]), action)
    outcome = F.when(F.col("invalid"), C.INVALID).when(missing, C.NOT_FOUND).when(_yes(conflict), C.CONFLICT).otherwise(done)
    return r.select("seq", "entity", "action", "target_id", "party_id", outcome.alias("outcome"))


def decide(t: Tables) -> DataFrame:
    """One row per request: seq, entity, action, target_id, outcome, and new_id for new parties and documents."""
    requests = freeze(_checked_requests(t))
    facts = freeze(_facts(t, requests))
    deleted = requests.filter("action = 'delete' and not invalid")
    blockers = freeze(C.deletion_blockers(t, C.present_targets(t, deleted)))
    tables = {"party": t.parties} | {side.entity: side.docs_of(t) for side in SIDES}
    largest = freeze(reduce(DataFrame.unionByName, [
        table.agg(F.lit(entity).alias("entity"), F.coalesce(F.max("id"), F.lit(0)).alias("largest")) for entity, table in tables.items()
    ]))
    state = facts.select(
        "seq", "entity", "action", "target_id", "party_id", F.lit(C.INVALID).alias("outcome"), F.lit(None).cast("long").alias("new_id")
    )
    while True:
        judged = freeze(_judge(facts, blockers, state))
        new = row_positions(judged.filter(F.col("outcome").isin("inserted", "created")).select("entity", "seq"), [F.col("entity"), F.col("seq")], "at")
        start = new.groupBy("entity").agg(F.min("at").alias("start")).join(largest, "entity")
        ids = new.join(F.broadcast(start), "entity").select("seq", (F.col("largest") + F.col("at") - F.col("start") + 1).alias("new_id"))
        following = freeze(judged.join(ids, "seq", "left"))
        last = state.select("seq", F.col("outcome").alias("last_outcome"), F.col("new_id").alias("last_id"))
        same = (F.col("outcome") == F.col("last_outcome")) & F.col("new_id").eqNullSafe(F.col("last_id"))
        settled = following.join(last, "seq").filter(~same).isEmpty()
        state = following
        if settled:
            return state.drop("party_id")


def changed_tables(t: Tables, decided: DataFrame, as_of: dt.datetime = C.DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The tables after the applied requests in ``decided``."""
    applied = decided.filter(~F.col("outcome").isin(*REJECTED))
    done = applied.select("seq", "new_id")

    parties = t.parties.unionByName(C.new_parties(C.insert_checks(t).join(done, "seq"), as_of))
    parties = C.with_party_patches(parties, C.party_patch_checks(t).join(done.select("seq"), "seq", "left_semi"))
    toggles = applied.filter(F.col("action").isin("deactivate", "reactivate")).groupBy("target_id").agg(
        F.max_by(F.col("action") == "reactivate", "seq").alias("_active")
    )
    parties = parties.join(toggles, parties["id"] == toggles["target_id"], "left").select(
        *[F.coalesce("_active", "active").alias("active") if c == "active" else F.col(c) for c in t.parties.columns]
    )
    changed = {"parties": parties, "articles": C.patch_articles(t).tables["articles"]}
    for side in SIDES:
        created = C.create_checks(t, side).join(done.select("seq"), "seq", "left_semi")
        numbered = C.numbered_docs(t, side, created.select("seq", "_type", "_party", "_term_value", "_v", "user_name"), as_of.date())
        docs = side.docs_of(t).unionByName(C.requested_docs(t, side, numbered, as_of.date()))
        changed[side.docs] = C.with_statuses(docs, C.status_checks(t, side).join(done.select("seq"), "seq", "left_semi"))
    gone = applied.filter("action = 'delete'").select("entity", F.col("target_id").alias("id")).distinct()
    return changed | C.without_deleted(t.with_tables(**changed), gone)


def apply_change_batch(t: Tables, folder: str, as_of: dt.datetime = C.DEFAULT_AS_OF) -> DataFrame:
    """Apply all change requests; the new tables are written to ``folder/snapshot``.

    Returns one row per request: seq, entity, action, target_id (the new id for new parties and documents), outcome.
    The rejected requests, with their reason, are written to ``folder/rejected``.
    """
    decided = decide(t)
    rows = decided.select("seq", "entity", "action", F.coalesce("new_id", "target_id").alias("target_id"), "outcome")
    rejected = rows.filter(F.col("outcome").isin(*REJECTED)).withColumnRenamed("outcome", "reason")
    run_all(
        [lambda: rejected.write.mode("errorifexists").parquet(f"{folder}/rejected")]
        + [(lambda n=name, d=df: write_table(d, f"{folder}/snapshot", n)) for name, df in changed_tables(t, decided, as_of).items()]
    )
    return rows

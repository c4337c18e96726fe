"""Batch changes to people and shifts: hiring, registering, removing, shifts.

Each job takes a batch of requests and returns a `Change`: one outcome row per
request (request_id, status, error_code, ...) and the new versions or new
rows of the tables it touches.  The result equals applying the requests one
by one in request_id order.  A rejected request changes nothing and never
stops the others.

Order matters only through a few shared resources (a person's identity, a
person's remaining roles); each is resolved with a grouping on that resource
and a comparison of request ids, never by replaying requests one at a time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..catalog import DOCUMENTS, Tables
from ..functions.text import is_valid_phone
from ..functions.time import add_elapsed, elapsed_is_valid
from ..lineage import reliable_checkpoint
from ..sources import requests as rq
from .ids import assign_ids, assign_several, last_key
from .relational import keep_matching

PERSON_KEY = ["last_name", "first_name", "middle_name", "birth_date", "phone"]
BAD_INPUT, NOT_NULL, CHECK, UNIQUE, FOREIGN_KEY, NO_ROW = "22P02", "23502", "23514", "23505", "23503", "P0001"


@dataclass
class Change:
    """Outcomes of a batch and the tables it changes.

    `tables` holds whole new versions; `appends` holds rows to add.
    """
    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)
    appends: dict[str, DataFrame] = field(default_factory=dict)


def first_error(*checks: tuple[Column, str]) -> Column:
    """The code of the first failing check, or null."""
    expr = None
    for failed, code in checks:
        cond = F.coalesce(failed, F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr


def status(code: Column) -> Column:
    return F.when(code.isNull(), F.lit("accepted")).otherwise(F.lit("rejected"))


def person_field_errors(extra_bad_input: Column | None = None) -> list[tuple[Column, str]]:
    """Checks of the five person fields, in order, before the duplicate check."""
    unreadable = ~F.col("body_ok") | ~F.col("birth_date__ok")
    if extra_bad_input is not None:
        unreadable = unreadable | extra_bad_input
    missing = F.lit(False)
    for c in PERSON_KEY:
        missing = missing | F.col(c).isNull()
    return [(unreadable, BAD_INPUT), (missing, NOT_NULL), (~is_valid_phone(F.col("phone")), CHECK)]


def resolve_first_claims(df: DataFrame, key: list[str], pre_error: str, post_error: str,
                         existing: DataFrame) -> DataFrame:
    """Decide uniqueness on `key` in request order.

    `pre_error` holds the code of checks that come before the duplicate check,
    `post_error` of those after it; both depend on the request alone.  A
    request is a duplicate when its key exists in `existing` or an earlier
    request with the key was accepted.  The accepted request of a key is the
    earliest one passing every other check, which one grouping finds.

    Only the existing rows whose key has the hash of a requested key are compared, so
    the values of a large table are not shuffled for a batch.
    """
    df = reliable_checkpoint(df.withColumn("_hash", F.xxhash64(*key)))
    named = existing.select(*key, F.xxhash64(*key).alias("_hash"))
    exists = (keep_matching(named, df.select("_hash"), "_hash").select(*key).distinct()
              .withColumn("_exists", F.lit(True)))
    df = df.join(exists, key, "left")
    eligible = F.col(pre_error).isNull() & F.col("_exists").isNull() & F.col(post_error).isNull()
    winners = df.where(eligible).groupBy(*key).agg(F.min("request_id").alias("_winner"))
    df = df.join(winners, key, "left")
    duplicate = F.col("_exists").isNotNull() | (F.col("_winner") < F.col("request_id"))
    code = F.coalesce(F.col(pre_error), F.when(duplicate, F.lit(UNIQUE)), F.col(post_error))
    return df.withColumn("error_code", code).drop("_exists", "_winner", "_hash")


def create_buyers(requests: DataFrame, tables: Tables) -> Change:
    """Register new buyers: a new person and a buyer row per accepted request."""
    req = rq.read_kind(requests, "new_buyer", rq.NEW_BUYER_FIELDS)
    pre = first_error(*person_field_errors(~F.col("discount_pct__ok")),
                      (F.col("discount_pct") <= 0, CHECK))
    req = req.withColumn("_pre", pre).withColumn("_post", F.lit(None).cast("string"))
    df = reliable_checkpoint(resolve_first_claims(req, PERSON_KEY, "_pre", "_post", tables["persons"]))
    accepted = df.where(F.col("error_code").isNull())
    accepted = assign_several(accepted, "request_id", {
        "person_id": last_key(tables, "persons", "person_id"), "buyer_id": last_key(tables, "buyers", "buyer_id")})
    ids = accepted.select("request_id", "person_id", "buyer_id")
    outcomes = df.join(ids, "request_id", "left").select(
        "request_id", status(F.col("error_code")).alias("status"), "error_code", "person_id", "buyer_id")
    new_persons = accepted.select("person_id", *PERSON_KEY)
    new_buyers = accepted.select("buyer_id", "person_id", "discount_pct")
    return Change(outcomes, appends={"persons": new_persons, "buyers": new_buyers})


def create_staff(requests: DataFrame, tables: Tables) -> Change:
    """Hire staff: a person, an identity document and a staff row per accepted request."""
    req = rq.read_kind(requests, "new_staff", rq.NEW_STAFF_FIELDS)
    titles = tables["job_titles"].select("title_id", "title", "access_level", F.lit(True).alias("_title_ok"))
    req = req.join(F.broadcast(titles), "title_id", "left")
    pre = first_error(*person_field_errors())
    post = first_error((~F.col("title_id__ok"), BAD_INPUT),
                       (F.col("title_id").isNull() | F.col("personal_code").isNull(), NOT_NULL),
                       (F.col("_title_ok").isNull(), FOREIGN_KEY))
    req = req.withColumn("_pre", pre).withColumn("_post", post)
    df = reliable_checkpoint(resolve_first_claims(req, PERSON_KEY, "_pre", "_post", tables["persons"]))
    accepted = df.where(F.col("error_code").isNull())
    accepted = assign_several(accepted, "request_id", {
        "person_id": last_key(tables, "persons", "person_id"), "staff_id": last_key(tables, "staff", "staff_id"),
        "passport_id": last_key(tables, "staff", "passport_id")})
    ids = accepted.select("request_id", "person_id", "staff_id", "passport_id")
    outcomes = df.join(ids, "request_id", "left").select(
        "request_id", status(F.col("error_code")).alias("status"), "error_code", "person_id", "staff_id",
        "passport_id", F.when(F.col("error_code").isNull(), F.col("title")).alias("title"),
        F.when(F.col("error_code").isNull(), F.col("access_level")).cast("int").alias("access_level"))
    return Change(outcomes, appends={
        "persons": accepted.select("person_id", *PERSON_KEY),
        DOCUMENTS.name: accepted.select("passport_id", F.col("passport_series").alias("series"),
                                        F.col("passport_number").alias("number")),
        "staff": accepted.select("staff_id", "person_id", "title_id", "personal_code", "passport_id"),
    })


def _count_by(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("person_id")).agg(
        F.count(F.lit(1)).alias(alias))


def remove_buyers(requests: DataFrame, tables: Tables) -> Change:
    """Remove buyer rows, and their person unless on the staff.

    Removing the person fails the whole request ('23503') while receipts or
    other buyer rows name it.  Such a person keeps its rows for every later
    request too, so each buyer row has one fate: its first request decides,
    and later requests for the same row see 'P0001' after an accepted removal
    or the same '23503' after a refused one.
    """
    req = rq.read_kind(requests, "remove_buyer", rq.REMOVE_BUYER_FIELDS)
    buyers = tables["buyers"].select("buyer_id", "person_id", F.lit(True).alias("_buyer"))
    persons = tables["persons"].select("person_id", F.lit(True).alias("_person"))
    staff_people = tables["staff"].select("person_id").where(F.col("person_id").isNotNull()).distinct() \
        .withColumn("_staff", F.lit(True))
    receipts = _count_by(tables["receipts"], "person_id", "_receipts")
    buyer_rows = _count_by(tables["buyers"], "person_id", "_buyer_rows")
    df = (req.join(buyers, "buyer_id", "left").join(persons, "person_id", "left")
          .join(staff_people, "person_id", "left").join(receipts, "person_id", "left")
          .join(buyer_rows, "person_id", "left"))
    person_goes = F.col("_person").isNotNull() & F.col("_staff").isNull()
    blocked = person_goes & ((F.coalesce(F.col("_receipts"), F.lit(0)) > 0)
                             | (F.coalesce(F.col("_buyer_rows"), F.lit(0)) > 1))
    first = df.where(F.col("fields_ok") & F.col("_buyer").isNotNull()).groupBy("buyer_id").agg(
        F.min("request_id").alias("_first"))
    df = df.join(first, "buyer_id", "left")
    repeat_after_accept = (F.col("request_id") > F.col("_first")) & ~blocked
    code = first_error((~F.col("fields_ok") | F.col("buyer_id").isNull(), BAD_INPUT),
                       (F.col("_buyer").isNull() | repeat_after_accept, NO_ROW),
                       (blocked, FOREIGN_KEY))
    df = df.withColumn("error_code", code).withColumn("_person_removed", F.col("error_code").isNull() & person_goes)
    df = reliable_checkpoint(df)
    outcomes = df.select("request_id", status(F.col("error_code")).alias("status"), "error_code",
                         F.coalesce(F.col("_person_removed"), F.lit(False)).alias("person_removed"))
    removed = df.where(F.col("error_code").isNull())
    new_buyers = tables["buyers"].join(removed.select("buyer_id"), "buyer_id", "left_anti")
    new_persons = tables["persons"].join(removed.where("_person_removed").select("person_id"), "person_id",
                                         "left_anti")
    return Change(outcomes, tables={"buyers": new_buyers, "persons": new_persons})


def remove_staff(requests: DataFrame, tables: Tables) -> Change:
    """Remove staff rows (never administrators), and the person when nothing else refers to it.

    Per person, the staff rows that can go (known, not level 3, no shifts) go
    in request order; only the removal of the person's last staff row may take
    the person, and it fails ('23503') when receipts name the person.  The
    identity document stays.
    """
    req = rq.read_kind(requests, "remove_staff", rq.REMOVE_STAFF_FIELDS)
    titles = tables["job_titles"].select("title_id", "access_level")
    staff = tables["staff"].select("staff_id", "person_id", "title_id", F.lit(True).alias("_staff")) \
        .join(F.broadcast(titles), "title_id", "left")
    staff_rows = _count_by(tables["staff"], "person_id", "_staff_rows")
    shifts = tables["shifts"].groupBy("staff_id").agg(F.count(F.lit(1)).alias("_shifts"))
    persons = tables["persons"].select("person_id", F.lit(True).alias("_person"))
    buyer_people = tables["buyers"].select("person_id").where(F.col("person_id").isNotNull()).distinct() \
        .withColumn("_buyer", F.lit(True))
    receipts = _count_by(tables["receipts"], "person_id", "_receipts")
    df = (req.join(staff, "staff_id", "left").join(shifts, "staff_id", "left")
          .join(staff_rows, "person_id", "left").join(persons, "person_id", "left")
          .join(buyer_people, "person_id", "left").join(receipts, "person_id", "left"))
    static = first_error((~F.col("fields_ok") | F.col("staff_id").isNull(), BAD_INPUT),
                         (F.col("_staff").isNull(), NO_ROW),
                         (F.col("access_level") == 3, NO_ROW),
                         (F.coalesce(F.col("_shifts"), F.lit(0)) > 0, FOREIGN_KEY))
    df = df.withColumn("_static", static)
    # The first request for each removable staff row, numbered per person in request order.
    firsts = (df.where(F.col("_static").isNull()).groupBy("staff_id", "person_id")
              .agg(F.min("request_id").alias("_first")))
    firsts = firsts.withColumn("_nth", F.row_number().over(
        Window.partitionBy("person_id").orderBy("_first")))
    df = df.join(firsts.select("staff_id", "_first", "_nth"), "staff_id", "left")
    is_first = F.col("request_id") == F.col("_first")
    last_row = F.col("_nth") == F.col("_staff_rows")
    takes_person = last_row & F.col("_buyer").isNull() & F.col("_person").isNotNull()
    blocked = (last_row & F.col("_buyer").isNull() & F.col("_person").isNotNull()
               & (F.coalesce(F.col("_receipts"), F.lit(0)) > 0))
    code = F.coalesce(F.col("_static"),
                      F.when(blocked, F.lit(FOREIGN_KEY)),
                      F.when(~is_first, F.lit(NO_ROW)))
    df = df.withColumn("error_code", code).withColumn(
        "_person_removed", F.col("error_code").isNull() & F.coalesce(takes_person & ~blocked, F.lit(False)))
    df = reliable_checkpoint(df)
    outcomes = df.select("request_id", status(F.col("error_code")).alias("status"), "error_code",
                         F.coalesce(F.col("_person_removed"), F.lit(False)).alias("person_removed"))
    removed = df.where(F.col("error_code").isNull())
    new_staff = tables["staff"].join(removed.select("staff_id"), "staff_id", "left_anti")
    new_persons = tables["persons"].join(removed.where("_person_removed").select("person_id"), "person_id",
                                         "left_anti")
    return Change(outcomes, tables={"staff": new_staff, "persons": new_persons})


def open_shifts(requests: DataFrame, tables: Tables) -> Change:
    """Open a shift per accepted request, for a known staff member at the given time."""
    req = rq.read_kind(requests, "shift_open", rq.SHIFT_OPEN_FIELDS)
    staff = tables["staff"].select("staff_id", F.lit(True).alias("_staff")).distinct()
    df = req.join(staff, "staff_id", "left")
    code = first_error((~F.col("fields_ok"), BAD_INPUT),
                       (F.col("staff_id").isNull() | F.col("started_at").isNull(), NOT_NULL),
                       (F.col("_staff").isNull(), FOREIGN_KEY))
    df = reliable_checkpoint(df.withColumn("error_code", code))
    accepted = assign_ids(df.where(F.col("error_code").isNull()), "request_id",
                          last_key(tables, "shifts", "shift_id"), "shift_id")
    outcomes = df.join(accepted.select("request_id", "shift_id"), "request_id", "left").select(
        "request_id", status(F.col("error_code")).alias("status"), "error_code", "shift_id",
        F.when(F.col("fields_ok"), F.col("staff_id")).alias("staff_id"),
        F.when(F.col("fields_ok"), F.col("started_at")).alias("started_at"))
    new_rows = accepted.select("shift_id", "staff_id", "started_at", F.lit(None).cast("timestamp_ntz").alias("ended_at"))
    return Change(outcomes, appends={"shifts": new_rows})


def close_shifts(requests: DataFrame, tables: Tables) -> Change:
    """Close shifts: end = start + the elapsed 'DD:HH:MM:SS' the till reports.

    A later request for the same shift overwrites an earlier end, so the new
    shifts table takes, per shift, the accepted request with the highest id.
    """
    req = rq.read_kind(requests, "shift_close", rq.SHIFT_CLOSE_FIELDS)
    shifts = tables["shifts"].select("shift_id", "started_at")
    df = req.join(shifts, "shift_id", "left")
    code = first_error((~F.col("fields_ok") | F.col("shift_id").isNull() | ~elapsed_is_valid(F.col("elapsed")),
                        BAD_INPUT))
    df = reliable_checkpoint(df.withColumn("error_code", code).withColumn(
        "ended_at", F.when(F.col("error_code").isNull(), add_elapsed(F.col("started_at"), F.col("elapsed")))))
    outcomes = df.select("request_id", status(F.col("error_code")).alias("status"), "error_code",
                         F.when(F.col("fields_ok"), F.col("shift_id")).alias("shift_id"), "ended_at")
    last = (df.where(F.col("error_code").isNull() & F.col("started_at").isNotNull())
            .groupBy("shift_id").agg(F.max(F.struct("request_id", "ended_at")).alias("_last"))
            .select("shift_id", F.col("_last.ended_at").alias("_new_end")))
    new_shifts = tables["shifts"].join(last, "shift_id", "left").select(
        "shift_id", "staff_id", "started_at",
        F.when(F.col("_new_end").isNotNull(), F.col("_new_end")).otherwise(F.col("ended_at")).alias("ended_at"))
    return Change(outcomes, tables={"shifts": new_shifts})


def shift_end_times(durations: DataFrame) -> DataFrame:
    """(shift_id, started, elapsed_text, ended): the start plus the elapsed
    'DD:HH:MM:SS' text as plain durations; null when the text is malformed."""
    return durations.select("shift_id", "started", "elapsed_text",
                            add_elapsed(F.col("started"), F.col("elapsed_text")).alias("ended"))

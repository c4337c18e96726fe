"""Reading the request log: de-duplication and typed decoding of JSON bodies.

The tills and back office send one JSON object per request.  Numbers arrive
either as JSON numbers or as numeric strings, an empty `person_id` means
none, times are 'yyyy-MM-dd HH:mm:ss' text and dates 'yyyy-MM-dd'.  Bodies
are decoded JVM-side: `from_json` into string fields (a non-string JSON value
keeps its JSON text), then each field is checked with a strict pattern and
cast.  For every field the decoder reports whether it was present, its typed
value and whether a present, non-null value failed to parse.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Digits sent as text; whether they fit 64 bits is left to the cast.  Only quantities may be negative texts.
DIGITS_PATTERN = r"^[0-9]+\z"
INT_PATTERN = r"^-?[0-9]+\z"
DECIMAL_PATTERN = r"^-?[0-9]{1,16}(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Field kinds understood by `decode`.
ID = "id"                  # bigint; JSON number or numeric string
OPT_ID = "opt_id"          # bigint where "" also means none
INT = "int"
PCT = "pct"                # decimal(7,2)
PRICE = "price"            # decimal(18,2)
DATE = "date"
TIMESTAMP = "timestamp"
TEXT = "text"              # taken as sent
ID_LIST = "id_list"        # array<bigint>, every entry must parse
ID_LIST_NULLS = "id_list_nulls"  # array<bigint>, null entries allowed
TEXT_MAP = "text_map"      # map<string,string>, JSON null kept as null


def dedupe(requests: DataFrame) -> DataFrame:
    """One row per request_id with the number of copies that carried it.

    Copies of a request are identical, so keeping any one is exact.  This is
    one hash aggregation on request_id with map-side pre-aggregation.
    """
    return requests.groupBy("request_id").agg(
        F.first("received_at").alias("received_at"),
        F.first("kind").alias("kind"),
        F.first("body").alias("body"),
        F.count(F.lit(1)).alias("copies"),
    )


def of_kind(requests: DataFrame, kind: str) -> DataFrame:
    """The requests of one kind, each request once.

    The kind filter runs before de-duplication so that it reaches the scan.
    """
    return (requests.where(F.col("kind") == kind)
            .select("request_id", "received_at", "kind", "body")
            .dropDuplicates(["request_id"]))


def is_json_object(body: Column) -> Column:
    """True when the text is exactly one JSON object, white space around it aside.

    The readers stop at the end of a value, whatever follows.  So the text must be the only entry
    of a list and a value of an object: nothing that may follow in one may follow in the other."""
    entries = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<string>")
    in_object = F.json_object_keys(F.concat(F.lit('{"v":'), body, F.lit("}")))
    return in_object.isNotNull() & (F.size(entries) == 1) & body.rlike(r"^\s*\{")


# The JSON types that tell a number from its text and a list or object from text that looks like one.
JSON_TYPES = {ID: "bigint", OPT_ID: "bigint", ID_LIST: "array<string>", ID_LIST_NULLS: "array<string>",
              TEXT_MAP: "map<string,string>"}


def _typed(raw: Column, kind: str, native: Column) -> tuple[Column, Column]:
    """(typed value, ok) for one field, from its text and from its value read as
    the JSON type of its kind; ok is false when a non-null value does not parse."""
    if kind in (ID, OPT_ID):
        text = F.when(raw == "", F.lit(None)).otherwise(raw) if kind == OPT_ID else raw
        value = F.coalesce(native, F.when(text.rlike(DIGITS_PATTERN), text.try_cast("bigint")))
        return value, text.isNull() | value.isNotNull()
    if kind == INT:
        value = F.when(raw.rlike(INT_PATTERN), raw.try_cast("int"))
        return value, raw.isNull() | value.isNotNull()
    if kind in (PCT, PRICE):
        target = T.DecimalType(7, 2) if kind == PCT else T.DecimalType(18, 2)
        good = raw.rlike(DECIMAL_PATTERN)
        value = F.when(good, raw.try_cast(target))
        return value, raw.isNull() | (good & value.isNotNull())
    if kind == DATE:
        good = raw.rlike(DATE_PATTERN)
        value = F.when(good, raw.try_cast("date"))
        return value, raw.isNull() | (good & value.isNotNull())
    if kind == TIMESTAMP:
        good = raw.rlike(TIMESTAMP_PATTERN)
        value = F.when(good, raw.try_cast("timestamp_ntz"))
        return value, raw.isNull() | (good & value.isNotNull())
    if kind == TEXT:
        return raw, F.lit(True)
    if kind in (ID_LIST, ID_LIST_NULLS):
        items = native
        parsed = F.transform(items, lambda x: F.when(x.rlike(INT_PATTERN), x.try_cast("bigint")))
        # As for single ids, only a JSON number may be negative, not its text.
        entries_ok = ~raw.contains('"-')
        if kind == ID_LIST:
            entries_ok = entries_ok & F.forall(items, lambda x: x.isNotNull())
        entries_ok = entries_ok & F.forall(
            F.arrays_zip(items.alias("i"), parsed.alias("p")),
            lambda z: z["i"].isNull() | z["p"].isNotNull())
        ok = raw.isNull() | (items.isNotNull() & F.coalesce(entries_ok, F.lit(False)))
        return F.when(ok, parsed), ok
    if kind == TEXT_MAP:
        return native, raw.isNull() | native.isNotNull()
    raise ValueError(f"unknown field kind {kind!r}")


def decode(requests: DataFrame, fields: dict[str, str]) -> DataFrame:
    """Typed fields from JSON bodies.

    Adds `body_ok` (the body is one JSON object) and for each field `f`:
    `f` (typed value, null when absent, null or unreadable), `f__present`
    (the key is in the object) and `f__ok` (the value is absent, null or
    parses).  `fields_ok` is true when the body and every field are readable.
    All columns are built in one projection over two parses of each body: as
    texts, and as the JSON types of the fields.
    """
    struct_type = ", ".join(f"`{name}`: string" for name in fields)
    native_type = ", ".join(f"`{name}`: {JSON_TYPES.get(kind, 'string')}" for name, kind in fields.items())
    body_ok = F.coalesce(is_json_object(F.col("body")), F.lit(False))
    parsed = requests.select(
        *requests.columns, body_ok.alias("body_ok"),
        F.when(body_ok, F.json_object_keys("body")).alias("_keys"),
        F.when(body_ok, F.from_json("body", f"struct<{struct_type}>")).alias("_raw"),
        F.when(body_ok, F.from_json("body", f"struct<{native_type}>")).alias("_native"))
    out_cols = []
    all_ok = F.col("body_ok")
    for name, kind in fields.items():
        value, ok = _typed(F.col("_raw").getField(name), kind, F.col("_native").getField(name))
        present = F.coalesce(F.array_contains(F.col("_keys"), F.lit(name)), F.lit(False))
        ok = F.col("body_ok") & F.coalesce(ok, F.lit(False))
        out_cols += [value.alias(name), present.alias(f"{name}__present"), ok.alias(f"{name}__ok")]
        all_ok = all_ok & ok
    return parsed.select(*requests.columns, "body_ok", *out_cols, all_ok.alias("fields_ok"))


def read_kind(requests: DataFrame, kind: str, fields: dict[str, str]) -> DataFrame:
    """Requests of one kind, once each, with decoded fields."""
    return decode(of_kind(requests, kind), fields)


SALE_FIELDS = {"sold_at": TIMESTAMP, "shift_id": ID, "person_id": OPT_ID, "pack_ids": ID_LIST}
BASKET_FIELDS = {"basket_id": ID, "person_id": OPT_ID, "pack_ids": ID_LIST,
                 "prescribed_product_ids": ID_LIST_NULLS}
BASKET_MOVE_FIELDS = {"basket_id": ID, "seq": ID, "action": TEXT, "pack_id": ID,
                      "prescribed_product_ids": ID_LIST_NULLS}
SUPPLY_FIELDS = {"offer_id": ID, "product_id": ID, "quantity": INT, "retail_price": PRICE,
                 "markup_pct": PCT, "delivered_on": DATE}
PERSON_FIELDS = {"last_name": TEXT, "first_name": TEXT, "middle_name": TEXT, "birth_date": DATE,
                 "phone": TEXT}
NEW_BUYER_FIELDS = {**PERSON_FIELDS, "discount_pct": PCT}
NEW_STAFF_FIELDS = {**PERSON_FIELDS, "title_id": ID, "personal_code": TEXT, "passport_series": TEXT,
                    "passport_number": TEXT}
REMOVE_BUYER_FIELDS = {"buyer_id": ID}
REMOVE_STAFF_FIELDS = {"staff_id": ID}
PATCH_FIELDS = {"table": TEXT, "key": ID, "changes": TEXT_MAP}
SIGN_IN_FIELDS = {"staff_id": ID, "personal_code": TEXT}
PAGE_VISIT_FIELDS = {"staff_id": ID, "personal_code": TEXT, "page": TEXT}
SHIFT_OPEN_FIELDS = {"staff_id": ID, "started_at": TIMESTAMP}
SHIFT_CLOSE_FIELDS = {"shift_id": ID, "elapsed": TEXT}


def parse_sale_requests(requests: DataFrame) -> DataFrame:
    """Sale requests as typed rows, with the reason a row cannot be read.

    reason: 'null_body', 'invalid_json' (not one JSON object), 'bad_field' (a
    present field fails to parse, or pack_ids is not a list), else null.  A
    missing field is not a parse error; its value is null.
    """
    df = read_kind(requests, "sale", SALE_FIELDS)
    reason = (F.when(F.col("body").isNull(), F.lit("null_body"))
              .when(~F.col("body_ok"), F.lit("invalid_json"))
              .when(~F.col("fields_ok"), F.lit("bad_field")))
    df = df.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull())
    kept = [F.when(F.col("valid"), F.col(c)).alias(c) for c in ("sold_at", "shift_id", "person_id", "pack_ids")]
    return df.select("request_id", "received_at", "valid", "reason", *kept)

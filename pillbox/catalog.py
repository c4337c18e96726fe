"""Table specifications of the pharmacy store and a lazy table loader.

Every stored table has a declared schema (never inferred), a primary key in its
first column, the columns that may hold null, its unique column sets, its
foreign keys and its value domains.  The integrity checks, the generic
insert/patch/delete jobs and the bulk loader are all driven from these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    # True where the source database declared the key NOT VALID, so rows
    # older than the constraint were never checked.
    unchecked_at_source: bool = False


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema: T.StructType
    nullable: tuple[str, ...] = ()
    uniques: tuple[tuple[str, ...], ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    positive: tuple[str, ...] = ()
    phones: tuple[str, ...] = ()
    # (made, expires): expires must come strictly after made.
    ordered_dates: tuple[str, str] | None = None
    # Fixed-size catalogue tables: their size does not grow with the data,
    # which is what makes broadcasting them safe.
    bounded: bool = False
    extra: dict = field(default_factory=dict)

    @property
    def key(self) -> str:
        return self.schema.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def required(self) -> list[str]:
        return [c for c in self.columns if c not in self.nullable]

    def type_of(self, column: str) -> T.DataType:
        for f in self.schema.fields:
            if f.name == column:
                return f.dataType
        raise KeyError(f"table {self.name} has no column {column!r}")


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
TS = T.TimestampNTZType()
PRICE = T.DecimalType(18, 2)
PCT = T.DecimalType(7, 2)
TOTAL = T.DecimalType(24, 6)


SPECS: dict[str, TableSpec] = {
    s.name: s
    for s in [
        TableSpec(
            "products",
            _schema(("product_id", LONG), ("name", STR), ("manufacturer", STR),
                    ("prescription_only", BOOL), ("dosage", STR)),
            uniques=(("name", "manufacturer", "dosage"),),
            bounded=True,
        ),
        TableSpec(
            "offers",
            _schema(("offer_id", LONG), ("product_id", LONG), ("wholesale_price", PRICE),
                    ("supplier_name", STR), ("quantity", INT)),
            foreign_keys=(ForeignKey("product_id", "products"),),
            positive=("wholesale_price", "quantity"),
            bounded=True,
        ),
        TableSpec(
            "job_titles",
            _schema(("title_id", LONG), ("access_level", INT), ("title", STR)),
            uniques=(("access_level", "title"),),
            bounded=True,
        ),
        TableSpec(
            "persons",
            _schema(("person_id", LONG), ("last_name", STR), ("first_name", STR),
                    ("middle_name", STR), ("birth_date", DATE), ("phone", STR)),
            uniques=(("last_name", "first_name", "middle_name", "birth_date", "phone"),),
            phones=("phone",),
        ),
        TableSpec(
            "buyers",
            _schema(("buyer_id", LONG), ("person_id", LONG), ("discount_pct", PCT)),
            nullable=("person_id", "discount_pct"),
            foreign_keys=(ForeignKey("person_id", "persons"),),
            positive=("discount_pct",),
        ),
        TableSpec(
            "staff",
            _schema(("staff_id", LONG), ("person_id", LONG), ("title_id", LONG),
                    ("personal_code", STR), ("passport_id", LONG)),
            foreign_keys=(ForeignKey("title_id", "job_titles"), ForeignKey("person_id", "persons")),
        ),
        TableSpec(
            "shifts",
            _schema(("shift_id", LONG), ("staff_id", LONG), ("started_at", TS), ("ended_at", TS)),
            nullable=("ended_at",),
            foreign_keys=(ForeignKey("staff_id", "staff"),),
        ),
        TableSpec(
            "packs",
            _schema(("pack_id", LONG), ("serial", STR), ("made_on", DATE), ("expires_on", DATE),
                    ("product_id", LONG), ("in_stock", BOOL)),
            uniques=(("serial", "in_stock"),),
            foreign_keys=(ForeignKey("product_id", "products"),),
            ordered_dates=("made_on", "expires_on"),
        ),
        TableSpec(
            "deliveries",
            _schema(("delivery_id", LONG), ("offer_id", LONG), ("retail_price", PRICE),
                    ("pack_id", LONG), ("delivered_on", DATE), ("markup_pct", PCT)),
            foreign_keys=(ForeignKey("offer_id", "offers"), ForeignKey("pack_id", "packs")),
            positive=("retail_price", "markup_pct"),
        ),
        TableSpec(
            "receipts",
            _schema(("receipt_id", LONG), ("sold_at", TS), ("person_id", LONG), ("shift_id", LONG)),
            nullable=("person_id",),
            foreign_keys=(ForeignKey("shift_id", "shifts"), ForeignKey("person_id", "persons")),
        ),
        TableSpec(
            "receipt_lines",
            _schema(("line_id", LONG), ("receipt_id", LONG), ("pack_id", LONG)),
            foreign_keys=(ForeignKey("receipt_id", "receipts", True), ForeignKey("pack_id", "packs", True)),
        ),
    ]
}

# The eleven stored tables, in dependency order (parents first).
STORED_TABLES: tuple[str, ...] = tuple(SPECS)

# Identity documents of staff live outside the eleven stored tables; hiring
# staff appends to this table.
DOCUMENTS = TableSpec(
    "documents",
    _schema(("passport_id", LONG), ("series", STR), ("number", STR)),
    nullable=("series", "number"),
)

REQUESTS_SCHEMA = _schema(("request_id", LONG), ("received_at", TS), ("kind", STR), ("body", STR))
# The tills' own journal: which till sent a request, when, and about which basket.
TILL_REQUESTS_SCHEMA = _schema(("request_id", LONG), ("till_id", LONG), ("basket_id", LONG), ("sent_at", TS))


def children_of(parent: str) -> list[tuple[str, ForeignKey]]:
    """Every (child table, foreign key) that refers to `parent`."""
    return [(s.name, fk) for s in SPECS.values() for fk in s.foreign_keys if fk.parent == parent]


class Tables(dict):
    """Table name -> DataFrame, read lazily from one folder of Parquet files.

    Reads always use the declared schema.  Entries may be replaced with new
    versions (for example after a change job), which is how jobs hand a
    changed store to the next job without mutating anything.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, issued: dict[str, int] | None = None,
                 **frames: DataFrame):
        super().__init__(**frames)
        self.spark = spark
        self.root = root
        # The last key ever issued per key column, where it is known: rows may have been removed since.
        self.issued = dict(issued or {})

    def __missing__(self, name: str) -> DataFrame:
        if self.root is None:
            raise KeyError(name)
        if name in SPECS:
            schema = SPECS[name].schema
        elif name == "api_requests":
            schema = REQUESTS_SCHEMA
        elif name == "till_requests":
            schema = TILL_REQUESTS_SCHEMA
        elif name == DOCUMENTS.name:
            schema = DOCUMENTS.schema
        else:
            raise KeyError(f"unknown table {name!r}")
        df = self.spark.read.schema(schema).parquet(f"{self.root.rstrip('/')}/{name}.parquet")
        self[name] = df
        return df

    def replaced(self, **frames: DataFrame) -> "Tables":
        out = Tables(self.spark, self.root, self.issued, **self)
        out.update(frames)
        return out


def read_tables(spark: SparkSession, root: str) -> Tables:
    """The store kept as one Parquet file or folder per table under `root`."""
    return Tables(spark, root)

"""Edge cases on small tables built here (all names and values are made up for the tests)."""

import datetime as dt
import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from pillbox.catalog import REQUESTS_SCHEMA, SPECS, STORED_TABLES, Tables
from pillbox.operators import people, relational, sales
from pillbox.operators.ids import assign_ids
from pillbox.plans import analytics, reports

T0 = dt.datetime(2024, 6, 3, 18, 0, 0)


def make_tables(spark, **rows) -> Tables:
    frames = {name: spark.createDataFrame(rows.get(name, []), SPECS[name].schema) for name in STORED_TABLES}
    log = [(i + 1, T0, kind, body if isinstance(body, str) or body is None else json.dumps(body))
           for i, (kind, body) in enumerate(rows.get("api_requests", []))]
    frames["api_requests"] = spark.createDataFrame(log, REQUESTS_SCHEMA)
    return Tables(spark, None, **frames)


def D(x):
    return Decimal(str(x))


PRODUCTS = [(1, "Calmaxol", "Acme Labs", False, "500 mg"), (2, "Dormirin", "Acme Labs", True, "10 mg")]
OFFERS = [(10, 1, D("110.00"), "North Supply", 40), (4, 2, D("45.30"), "East Supply", 50)]
PERSONS = [(1, "Ivanova", "Anna", "Petrovna", dt.date(1980, 1, 1), "+79001234567"),
           (2, "Petrov", "Oleg", "", dt.date(1975, 5, 5), "+79007654321"),
           (3, "Sidorov", "Ivan", "Ilyich", dt.date(1990, 2, 2), "+79001112233")]
BUYERS = [(1, 1, D("10")), (2, 2, D("25"))]
TITLES = [(1, 1, "cashier"), (2, 2, "manager"), (3, 3, "administrator")]
STAFF = [(1, 3, 1, "111111", 500), (2, 3, 3, "222222", 501)]
SHIFTS = [(178, 1, dt.datetime(2024, 6, 3, 8), None), (216, 1, dt.datetime(2024, 6, 4, 8), None)]


def pack(pid, serial, in_stock=True, product=1):
    return (pid, serial, dt.date(2024, 5, 1), dt.date(2025, 5, 1), product, in_stock)


def delivery(did, pid, price, offer=10):
    return (did, offer, D(price), pid, dt.date(2024, 5, 31), D("32"))


def sale(packs, person=None, shift=178, at="2024-06-03 18:00:00"):
    return ("sale", {"sold_at": at, "shift_id": shift, "person_id": person, "pack_ids": packs})


def base(**extra):
    rows = dict(products=PRODUCTS, offers=OFFERS, persons=PERSONS, buyers=BUYERS, job_titles=TITLES, staff=STAFF,
                shifts=SHIFTS)
    rows.update(extra)
    return rows


def outcomes(result, key="request_id"):
    return {r[key]: r for r in result.collect()}


def test_worked_totals_quotes_and_running_revenue(spark):
    # Four packs at 167.20 anonymous; 61 at 106.99 with 10% off; 3 at 321.97 with 25% off.
    packs, dels, receipts, lines = [], [], [], []
    pid = 0

    def add_receipt(rid, shift, when, n, price, person):
        nonlocal pid
        receipts.append((rid, when, person, shift))
        for _ in range(n):
            pid += 1
            packs.append(pack(pid, f"{pid:05x}AA", in_stock=False))
            dels.append(delivery(pid, pid, price))
            lines.append((pid, rid, pid))

    add_receipt(62, 178, dt.datetime(2024, 6, 3, 20), 4, "167.20", None)
    add_receipt(65, 216, dt.datetime(2024, 6, 4, 10), 61, "106.99", 1)
    add_receipt(67, 216, dt.datetime(2024, 6, 4, 12), 3, "321.97", 2)
    receipts.append((73, dt.datetime(2024, 6, 4, 13), None, 216))
    t = make_tables(spark, **base(packs=packs, deliveries=dels, receipts=receipts, receipt_lines=lines))
    totals = outcomes(sales.sale_totals(t), "receipt_id")
    assert totals[62].total == D("668.800000") and totals[65].total == D("5873.751000")
    assert totals[67].total == D("724.432500") and totals[73].total is None
    run = outcomes(sales.shift_running_revenue(t), "receipt_id")
    assert (run[62].quote, run[65].quote, run[67].quote, run[73].quote) == (669, 5873, 725, 0)
    assert (run[65].running_revenue, run[67].running_revenue, run[73].running_revenue) == (5873, 6598, 6598)
    footer = reports.sales_report_total(t, "2024-06-03", "2024-06-05").first()
    assert footer.report_rows == 68 and footer.receipts == 3
    assert footer.revenue == D("668.8") + D("5873.751") + D("724.4325")
    only_62 = reports.sales_report(t, "2024-06-03", "2024-06-04").select("receipt_id").distinct().collect()
    assert [r.receipt_id for r in only_62] == [62]
    summary = outcomes(analytics.shift_summary(t), "shift_id")
    assert summary[216].till_revenue == 6598 and summary[216].receipts == 3


def test_period_and_attribute_arguments(spark):
    t = make_tables(spark, **base(packs=[pack(1, "aaaaaAA"), pack(2, "bbbbbBB", in_stock=False)]))
    with pytest.raises(ValueError):
        relational.filter_period(t["receipts"], "sold_at", "2024-06-03", "2024-06-03")
    with pytest.raises(ValueError):
        relational.filter_period(t["receipts"], "sold_at", None, "2024-06-03")
    assert relational.filter_by_attributes(t, "packs", {}).count() == 2
    assert relational.filter_by_attributes(t, "packs", {"in_stock": None}).count() == 0
    assert relational.filter_by_attributes(t, "packs", {"in_stock": "true"}).count() == 1
    with pytest.raises(ValueError):
        relational.filter_by_attributes(t, "packs", {"colour": "red"})
    with pytest.raises(ValueError):
        relational.scan_table(t, "documents")
    with pytest.raises(Exception):
        relational.filter_by_attributes(t, "packs", {"pack_id": "one"}).collect()
    df = spark.createDataFrame([("ИВАНОВА",), ("100%",), ("1000",), (None,)], "v string")
    assert relational.search_column(df, "v", " иван ").count() == 1
    assert relational.search_column(df, "v", "%").collect()[0].v == "100%"
    assert relational.search_column(df, "v", "   ").count() == 4


def test_sort_order_of_mixed_values(spark):
    df = spark.createDataFrame([(1, "10"), (2, "9"), (3, "b"), (4, "A"), (5, None)], "id bigint, v string")
    got = [r.v for r in relational.sort_rows(df, "v", ["id"]).collect()]
    assert got == ["9", "10", "A", "b", None]


def test_pack_price_lists_keep_order_and_repeats(spark):
    t = make_tables(spark, **base(packs=[pack(5, "aaaaaAA")], deliveries=[delivery(2, 5, "7.00"), delivery(1, 5, "9.00")]))
    baskets = spark.createDataFrame([(1, 1, None, [5, 5, 77], [])],
                                    "request_id bigint, basket_id bigint, person_id bigint, pack_ids array<bigint>, "
                                    "prescribed_product_ids array<bigint>")
    rows = sorted(sales.basket_pack_prices(baskets, t).collect(), key=lambda r: r.list_pos)
    assert [(r.pack_id, r.price) for r in rows] == [(5, D("9.00")), (5, D("9.00")), (77, None)]
    q = sales.basket_quotes(baskets, t).first()
    assert q.pack_sum is None and q.quote is None


def test_new_buyers_discount_and_duplicates(spark):
    person = {"last_name": "Lebedeva", "first_name": "Vera", "middle_name": "Ivanovna",
              "birth_date": "1991-03-04", "phone": "+79005556677"}
    reqs = [("new_buyer", {**person, "discount_pct": "0"}), ("new_buyer", {**person, "discount_pct": "5"}),
            ("new_buyer", {**person, "discount_pct": 7}), ("new_buyer", {**person, "phone": "89005556677"}),
            ("new_buyer", {**person, "birth_date": "1991-02-30"})]
    t = make_tables(spark, **base(api_requests=reqs))
    change = people.create_buyers(t["api_requests"], t)
    got = outcomes(change.outcomes)
    assert [got[i].error_code for i in range(1, 6)] == ["23514", None, "23505", "23514", "22P02"]
    assert got[2].person_id > 3 and change.appends["persons"].count() == 1


def test_new_ids_do_not_depend_on_partitioning(spark):
    df = spark.createDataFrame([(i * 7919 % 100_003,) for i in range(1, 2000)], "request_id bigint")
    a = assign_ids(df, "request_id", 500, "new_id")
    b = assign_ids(df.repartition(13), "request_id", 500, "new_id")
    rows_a = sorted(map(tuple, a.collect()))
    assert rows_a == sorted(map(tuple, b.collect()))
    ids = [r[1] for r in rows_a]
    assert ids == sorted(ids) and ids[0] == 501 and len(set(ids)) == len(ids)


def test_report_export_has_labels_and_a_total_row(spark, tmp_path):
    dels = [delivery(1, 1, "145.20"), delivery(2, 2, "145.20", offer=4)]
    t = make_tables(spark, **base(packs=[pack(1, "aaaaaAA"), pack(2, "bbbbbBB", product=2)], deliveries=dels))
    report = reports.supply_report(t, "2024-05-01", "2024-06-30")
    labels = {"offer_id": "Offer", "supplier_name": "Supplier", "spend": "Spend"}
    lines = reports.export_lines(report, labels, "spend", {"offer_id": "Total"}, ("offer_id",))
    reports.write_export(lines, len(labels), str(tmp_path / "supply"))
    written = "".join(p.read_text() for p in sorted((tmp_path / "supply").glob("part-*"))).splitlines()
    assert written[0] == "Offer,Supplier,Spend" and written[-1] == "Total,,155.30"
    assert [x.split(",")[0] for x in written[1:-1]] == ["4", "10"]


def test_the_total_of_an_export_is_that_of_its_lines(spark):
    # Amounts that come out differently each time, so a report computed twice would not add up.
    amount = F.udf(lambda _: random.randrange(10**6), "long").asNondeterministic()
    report = spark.range(50, numPartitions=4).select("id", amount("id").alias("amount"))
    cells = [r.cells for r in reports.export_lines(report, {"id": "Id", "amount": "Amount"}, "amount", order=("id",)).collect()]
    assert cells[0] == ["Id", "Amount"] and [c[0] for c in cells[1:-1]] == [str(i) for i in range(50)]
    assert int(cells[-1][1]) == sum(int(c[1]) for c in cells[1:-1])


def test_project_columns_picks_orders_renames_and_hides(spark):
    t = make_tables(spark, **base())
    df = relational.project_columns(t["staff"], {"staff_id": "Id", "personal_code": "Code", "title_id": "Title"},
                                    hide=("personal_code",))
    assert df.columns == ["Id", "Title"]
    assert relational.project_columns(t["products"], ["name", "product_id"]).columns == ["name", "product_id"]
    with pytest.raises(ValueError):
        relational.project_columns(t["products"], ["colour"])


def test_month_end_stock_agrees_with_the_packs_in_stock(spark):
    packs = [pack(1, "aaaaaAA"), pack(2, "bbbbbBB"), pack(3, "cccccCC", in_stock=False)]
    # Pack 1 is delivered twice, pack 2 never, pack 3 is sold.
    t = make_tables(spark, **base(packs=packs, deliveries=[delivery(1, 1, "5.00"), delivery(2, 1, "5.00"), delivery(3, 3, "5.00")],
                                  receipts=[(1, T0, None, 1)], receipt_lines=[(1, 1, 3)]))
    last = analytics.stock_turnover(t).orderBy(F.desc("month")).first()
    assert last.on_hand_end == analytics.stock_levels(t).first().in_stock_packs == 2


def test_rows_are_ranked_alike_however_they_are_split(spark):
    from pillbox.operators.relational import sort_positions

    values = ["9007199254740993", "9007199254740992", "5\t", " 4 ", "1e400", "b", "A", "-", None, "0.5", "7"] + ["b"] * 50
    want = [9, 3, 2, 10, 1, 0, 4, 7, 6, 5, *range(11, 61), 8]
    df = spark.createDataFrame(list(enumerate(values)), "id bigint, v string")
    for n in (1, 7):
        got = sort_positions(df.repartition(n), "v", ["id"]).orderBy("sort_pos").collect()
        assert [r.sort_pos for r in got] == list(range(1, len(values) + 1))
        assert [r.id for r in got] == want


def test_outlying_ids_do_not_gather_the_others(spark):
    from pillbox.operators.ids import assign_ids, with_positions

    df = spark.range(5000).select(F.when(F.col("id") == 4999, 1 << 62).otherwise(F.col("id")).alias("request_id"))
    ids = [r.new_id for r in assign_ids(df, "request_id", 100).orderBy("request_id").collect()]
    assert ids == list(range(101, 5101))
    plan = with_positions(df, [F.col("request_id")], "n")._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert with_positions(df.limit(0), [F.col("request_id")], "n").count() == 0


def test_names_that_differ_in_case_only_are_one_person(spark):
    from pillbox.plans.audits import duplicate_persons

    names = ["Groß", "GROSS", "groẞ", "ΠΑΠΑΣ", "παπασ", "Παπας", "İl", "ıl", "Il", "ﬁn", "FIN"]
    rows = [(i, n, "x", "", dt.date(2000, 1, 1), "+79990000001") for i, n in enumerate(names)]
    persons = spark.createDataFrame(rows, SPECS["persons"].schema)
    groups = {r.person_id: r.group_id for r in duplicate_persons({"persons": persons}).collect()}
    assert groups == {0: 0, 1: 0, 2: 0, 3: 3, 4: 3, 5: 3, 9: 9, 10: 9}


def test_a_value_that_most_rows_share_is_reported_for_all_of_them(spark):
    from pillbox.operators.checks import rows_sharing_values

    rows = spark.range(20_000).select(F.col("id").alias("row_key"), F.when(F.col("id") % 3 > 0, "hot").otherwise(
        F.col("id").cast("string")).alias("a"), F.when(F.col("id") % 5 > 0, 1).alias("b"))
    found = rows_sharing_values([rows, rows.select("row_key", "row_key").toDF("row_key", "key")]).groupBy("set_no", "first_key", "group_size").count().collect()
    hot = sum(1 for i in range(20_000) if i % 3 and i % 5)
    assert [tuple(r) for r in found] == [(0, 1, hot, hot)]

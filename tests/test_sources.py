"""CSV and JDBC sources, and the streaming jobs, on small made-up inputs."""

import os
import tempfile

import pytest
from pyspark.sql.types import LongType, StructField, StructType

from goldsmith.plans.aggregates import activity_pivot
from goldsmith.plans.silver import silver_table
from goldsmith.sources.csv import discover_tables, read_csv_table
from goldsmith.sources.catalog import TABLES
from goldsmith.streaming.activities import (
    compact_activity_summary,
    read_activity_summary,
    start_activity_summary,
    start_bronze_ingest,
)

# Made-up rows for the tests.
CSV_HEADER = "opportunity_id,account_id,name,stage,amount,created_at,close_date\n"
CSV_FILE_A = (CSV_HEADER + '1,7,"Deal, with comma","won",10.5,"2024-01-01 10:00:00","2024-02-01"\n'
              '2,NA,"Say ""hi""","lost",,"",NA\n')
CSV_FILE_B = CSV_HEADER + '3,None,"Café d\'été",null,3.0,"2024-03-01",""\n'


def test_csv_tables_are_found_recursively_and_read_with_declared_types(spark):
    root = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    os.makedirs(f"{root}/crm/a")
    os.makedirs(f"{root}/crm/b/c")
    open(f"{root}/crm/a/opportunities.csv", "w").write(CSV_FILE_A)
    open(f"{root}/crm/b/c/opportunities.csv", "w").write(CSV_FILE_B)
    open(f"{root}/crm/b/notes.txt", "w").write("not a table")
    assert discover_tables(spark, root) == ["opportunities"]
    df = read_csv_table(spark, root, "opportunities")
    assert dict(df.dtypes)["amount"] == "double" and dict(df.dtypes)["created_at"] == "string"
    rows = {r["opportunity_id"]: r for r in df.collect()}
    assert rows[1]["name"] == "Deal, with comma" and rows[1]["amount"] == 10.5
    assert rows[2]["name"] == 'Say "hi"' and rows[2]["account_id"] is None and rows[2]["amount"] is None
    assert rows[2]["created_at"] == "" and rows[2]["close_date"] is None
    assert rows[3]["name"] == "Café d'été" and rows[3]["account_id"] is None and rows[3]["stage"] is None


def test_quoted_words_are_values_and_undeclared_columns_stay(spark, tmp_path):
    head, rows = "a,product_id,note,n,x,b\n", ['"None",1,"NA",1,1.5,true', ',2,"",NA,2,NA', 'None,3,"null, or ""not""",7,,false']
    (tmp_path / "products.csv").write_text(head + "\n".join(rows) + "\n")
    schema = StructType([StructField("product_id", LongType())])
    df = read_csv_table(spark, str(tmp_path), "products", schema)
    assert [t for _, t in df.dtypes] == ["string", "bigint", "string", "bigint", "double", "boolean"]
    assert sorted((tuple(r) for r in df.collect()), key=lambda r: r[1]) == [
        ("None", 1, "NA", 1, 1.5, True), (None, 2, "", None, 2.0, None), (None, 3, 'null, or "not"', 7, None, False)]
    with pytest.raises(ValueError, match="sku"):
        read_csv_table(spark, str(tmp_path), "products")


@pytest.mark.parametrize("multiline", [False, True])
def test_each_file_is_read_by_its_own_header(spark, tmp_path, multiline):
    files = {"a": '\nid,name,score\n1,"one",5\n2,"id,name",6\n' if not multiline else 'id,name,score\n1,"one",5\n2,"id,name",6\n',
             "b c%20": 'score,extra,id\n7,"x",3\n', "d": "name,id\n"}
    for folder, text in files.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "notes.csv").write_text(text)
    schema = StructType([StructField("id", LongType())])
    df = read_csv_table(spark, str(tmp_path), "notes", schema, multiline)
    assert df.columns == ["id", "extra", "name", "score"]
    assert sorted(tuple(r) for r in df.collect()) == [(1, None, "one", 5), (2, None, "id,name", 6), (3, "x", None, 7)]
    (tmp_path / "d" / "notes.csv").write_text('name,id\n"four",4,4\n')
    with pytest.raises(Exception, match="wrong number of fields"):
        read_csv_table(spark, str(tmp_path), "notes", schema, multiline).collect()


def test_headers_are_found_without_sorting_the_lines(spark, tmp_path):
    for folder, text in {"a": "id,score\n1,5\n", "b": "\nscore,id\n6,2\n"}.items():
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "notes.csv").write_text(text)
    df = read_csv_table(spark, str(tmp_path), "notes")
    assert sorted((r.id, r.score) for r in df.collect()) == [(1, 5), (2, 6)]
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" in plan and "SortAggregate" not in plan


def test_line_breaks_inside_quotes(spark, tmp_path):
    (tmp_path / "notes.csv").write_text('id,text\n1,"two\nlines"\n2,"one"\n')
    rows = read_csv_table(spark, str(tmp_path), "notes", multiline=True).collect()
    assert sorted(tuple(r) for r in rows) == [(1, "two\nlines"), (2, "one")]


def _land(spark, rows, folder):
    spark.createDataFrame(rows, TABLES["activities"].schema).coalesce(1).write.mode("append").parquet(folder)


def test_streaming_survives_restarts_with_late_and_repeated_rows(spark):
    work = tempfile.mkdtemp(prefix="stream-", dir="/tmp")
    landing = f"{work}/landing"
    batches = [
        [(1, 1, 10, "call", "2024-03-10 10:00:00"), (2, 1, 10, "fax", "2024-03-11 10:00:00"),
         (3, 2, None, "email", "2024-03-11 11:00:00")],
        [(1, 1, 10, "call", "2024-03-10 10:00:00"),  # re-delivered after a restart
         (4, 2, 10, "demo", "2024-02-01 09:00:00"),  # weeks late
         (5, 3, 11, "note", "bad time")],
        [(6, 3, 11, "Call", "2024-03-12 00:00:00")],
    ]
    everything = []
    for rows in batches:
        everything += rows
        _land(spark, rows, landing)
        for start in (
            lambda: start_bronze_ingest(spark, landing, f"{work}/bronze", f"{work}/ck_bronze"),
            lambda: start_activity_summary(spark, landing, f"{work}/summary", f"{work}/ck_summary"),
        ):
            q = start()
            q.awaitTermination()
            q.stop()
    bronze = sorted(tuple(r) for r in spark.read.parquet(f"{work}/bronze").collect())
    assert bronze == sorted(everything)
    expected = activity_pivot(silver_table("activities", spark.createDataFrame(everything, TABLES["activities"].schema)))
    summary = lambda: sorted(tuple(r) for r in read_activity_summary(spark, f"{work}/summary").collect())
    assert summary() == sorted(tuple(r) for r in expected.collect())
    table = compact_activity_summary(spark, f"{work}/summary")
    assert compact_activity_summary(spark, f"{work}/summary") == table
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == summary()

    more = [(7, 3, 11, "email", "2024-03-13 00:00:00")]
    _land(spark, more, landing)
    start_activity_summary(spark, landing, f"{work}/summary", f"{work}/ck_summary").awaitTermination()
    expected = activity_pivot(silver_table("activities", spark.createDataFrame(everything + more, TABLES["activities"].schema)))
    assert summary() == sorted(tuple(r) for r in expected.collect())
    read = read_activity_summary(spark, f"{work}/summary").inputFiles()
    assert {f.split("/summary/")[1].split("/part-")[0].split("=")[0] for f in read} == {table.split("/summary/")[1], "batch_id"}


def test_csv_round_trip_of_arbitrary_text(spark):
    import csv

    from hypothesis import given, settings
    from hypothesis import strategies as st

    text = st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc")), max_size=40).filter(
        lambda t: t not in ("NA", "null", "None")
    )
    rows_strategy = st.lists(st.tuples(st.integers(1, 10**9), st.one_of(st.none(), text), st.one_of(st.none(), text)),
                             min_size=1, max_size=30)

    @settings(max_examples=15, deadline=None)
    @given(rows_strategy)
    def round_trip(rows):
        root = tempfile.mkdtemp(prefix="csv-prop-", dir="/tmp")
        os.makedirs(f"{root}/crm")
        with open(f"{root}/crm/opportunities.csv", "w", newline="", encoding="utf-8") as handle:
            writer = csv.writer(handle, quoting=csv.QUOTE_NOTNULL)
            writer.writerow(["opportunity_id", "account_id", "name", "stage", "amount", "created_at", "close_date"])
            for key, name, stage in rows:
                writer.writerow([key, None, name, stage, None, None, None])
        got = read_csv_table(spark, root, "opportunities").select("opportunity_id", "name", "stage").collect()
        assert sorted((tuple(r) for r in got), key=repr) == sorted(rows, key=repr)

    round_trip()


def test_primary_key_statements_follow_the_database_dialect():
    from goldsmith.sources.jdbc import JdbcTarget, primary_key_ddl
    postgres = primary_key_ddl(JdbcTarget("jdbc:postgresql://db/analytics"), "invoice_financial", "invoice_id")
    assert postgres == [
        'ALTER TABLE gold.invoice_financial ALTER COLUMN "invoice_id" SET NOT NULL',
        'ALTER TABLE gold.invoice_financial ADD CONSTRAINT invoice_financial_pk PRIMARY KEY ("invoice_id")',
    ]
    derby = primary_key_ddl(JdbcTarget("jdbc:derby:marts", schema="g"), "crm_lead", "lead_id")
    assert derby[0] == 'ALTER TABLE g.crm_lead ALTER COLUMN "lead_id" NOT NULL'
    target = JdbcTarget("jdbc:postgresql://db/a", user="u", password="p", driver="org.postgresql.Driver")
    assert target.properties() == {"user": "u", "password": "p", "driver": "org.postgresql.Driver"}

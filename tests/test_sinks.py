"""Round trips through the writers: CSV export, listings table, incremental runs, dead letters."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pyspark.sql import functions as F

from casaflux.functions.vocab import EXPORT_HEADER
from casaflux.operators import delivery, export
from casaflux.operators.flatten import flatten_responses
from casaflux.plans.crawl import flattened, responses
from casaflux.sinks import listings_table
from casaflux.sinks.csv_export import read_listings_csv, write_listings_csv
from casaflux.sinks.versioned import read_latest_version, write_new_version
from casaflux.sources.tables import read_table
from tests.oracle import assert_same_rows, rows_of_spark


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_csv_bytes_and_round_trip(spark):
    rows = spark.createDataFrame([("r1", "a,b", 'say "hi"', "line1\nline2\r\nline3", "")],
                                 "run_id string, room_type string, space_type string, preview_amenities string, city string")
    full = rows.select("run_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) if c in rows.columns else F.lit("").alias(c)
                                   for c in export.EXPORT_COLUMNS])
    path = _scratch() + "/export"
    write_listings_csv(full, path)
    files = glob.glob(path + "/run_id=r1/*.csv")
    data = b"".join(open(f, "rb").read() for f in files)
    header = ",".join(EXPORT_HEADER).encode("utf-8") + b"\n"
    assert data.startswith(header)
    assert b'"a,b","say ""hi"""' in data and b'"line1\nline2\r\nline3"' in data
    back = read_listings_csv(spark, path).first()
    assert back.room_type == "a,b" and back.space_type == 'say "hi"' and back.city == ""
    assert back.preview_amenities == "line1\nline2\r\nline3"


def test_export_appends_runs_without_rewriting(spark, odd):
    path = _scratch() + "/export"
    rows = export.export_rows(flattened(spark, odd), "PORTAL", "https://portal.example", keep=["run_id"])
    runs = sorted(r[0] for r in rows.select("run_id").distinct().collect())
    write_listings_csv(rows.filter(F.col("run_id") == runs[0]), path)
    before = sorted(glob.glob(path + f"/run_id={runs[0]}/*.csv"))
    stamps = [os.path.getmtime(f) for f in before]
    write_listings_csv(rows.filter(F.col("run_id") != runs[0]), path)
    assert sorted(glob.glob(path + f"/run_id={runs[0]}/*.csv")) == before
    assert [os.path.getmtime(f) for f in before] == stamps
    assert sorted(os.path.basename(p) for p in glob.glob(path + "/run_id=*")) == [f"run_id={r}" for r in runs]
    assert_same_rows(rows_of_spark(read_listings_csv(spark, path)), rows_of_spark(rows))


def test_listings_table_rewrites_only_its_run(spark, odd):
    path = _scratch() + "/listings"
    flat = flattened(spark, odd)
    listings_table.write_listings_table(flat, path)
    run = flat.select(F.min("run_id")).first()[0]
    listings_table.write_listings_table(flat.filter(F.col("run_id") == run).limit(3), path)
    back = listings_table.read_listings_table(spark, path)
    assert back.filter(F.col("run_id") == run).count() == 3
    assert back.filter(F.col("run_id") != run).count() == flat.filter(F.col("run_id") != run).count()


def test_flatten_new_runs_repairs_cut_off_run_and_is_idempotent(spark, odd):
    path = _scratch() + "/listings"
    raw = responses(spark, odd)
    flat = flatten_responses(raw)
    runs = sorted(r[0] for r in flat.select("run_id").distinct().collect())
    listings_table.write_listings_table(flat.filter(F.col("run_id") == runs[0]), path)
    first = listings_table.flatten_new_runs(spark, raw, path, flatten_responses)
    assert first == runs
    cut = flat.filter(F.col("run_id") == runs[1]).limit(10)
    listings_table.write_listings_table(cut, path)
    assert listings_table.flatten_new_runs(spark, raw, path, flatten_responses) == [runs[1]]
    assert listings_table.flatten_new_runs(spark, raw, path, flatten_responses) == []
    assert_same_rows(rows_of_spark(listings_table.read_listings_table(spark, path)), rows_of_spark(flat))


def test_run_that_loses_its_rows_and_run_absent_from_responses(spark, odd):
    path = _scratch() + "/listings"
    raw = responses(spark, odd)
    runs = sorted(r[0] for r in raw.select("run_id").distinct().collect())
    listings_table.flatten_new_runs(spark, raw, path, flatten_responses)
    first_now_empty = raw.where(F.col("run_id") == runs[0]).withColumn("body", F.lit("<html>"))
    for written in ([runs[0]], []):
        assert listings_table.flatten_new_runs(spark, first_now_empty, path, flatten_responses) == written
        left = listings_table.read_updated_table(spark, path)
        assert_same_rows(rows_of_spark(left), rows_of_spark(flatten_responses(raw.where(F.col("run_id") != runs[0]))))
    assert listings_table.flatten_new_runs(spark, raw, path, flatten_responses) == [runs[0]]
    assert_same_rows(rows_of_spark(listings_table.read_updated_table(spark, path)), rows_of_spark(flatten_responses(raw)))


def test_dead_letters_replay_exactly(spark, odd):
    flat = flattened(spark, odd)
    batches = delivery.deliver_listing_batches(flat, read_table(spark, odd, "delivery_acks"))
    folder = _scratch() + "/dead"
    delivery.dead_letter_lines(batches).write.text(folder)
    with open(folder + "/extra-lines.txt", "w", encoding="utf-8") as fh:
        fh.write("\nnot json at all\n")
    records, bad = delivery.replay_dead_letters(spark.read.text(folder))
    assert bad.count() == 2
    numbered = delivery.assign_batches(flat)
    undelivered = batches.filter(~F.col("delivered")).select("run_id", "region", "batch_no")
    want = numbered.join(undelivered, ["run_id", "region", "batch_no"]).select(
        "run_id", "region", "batch_no", "pos", "listing_id", "host_id", "rate")
    assert_same_rows(rows_of_spark(records.select(*want.columns)), rows_of_spark(want))


def test_payloads_parse_back_to_records(spark, odd):
    flat = flattened(spark, odd)
    batches = delivery.deliver_listing_batches(flat, read_table(spark, odd, "delivery_acks"))
    one = batches.orderBy("run_id", "region", "batch_no").first()
    records = json.loads(one.payload)
    assert len(records) == one.n and set(records[0]) == set(delivery.LISTING_COLUMNS)
    want = (delivery.assign_batches(flat).filter((F.col("run_id") == one.run_id) & (F.col("region") == one.region)
                                                 & (F.col("batch_no") == one.batch_no)).orderBy("pos").collect())
    assert [r["listing_id"] for r in records] == [w.listing_id for w in want]
    sizes = batches.groupBy("run_id", "region").agg(F.max("batch_no").alias("last"), F.count_if(F.col("n") != 100).alias("short"))
    assert sizes.filter(F.col("short") > 1).count() == 0


def test_versioned_table_never_overwrites(spark):
    path = _scratch() + "/table"
    df = spark.range(3)
    assert write_new_version(df, path) == 1
    assert write_new_version(df.limit(1), path) == 2
    assert read_latest_version(spark, path).count() == 1
    assert os.path.isdir(path + "/v=00000001")


def test_batch_sizes_and_delivery_flags(spark, odd):
    from casaflux.plans import outputs
    from tests.oracle import assert_same
    got = outputs.deliver_listing_batches(spark, odd).select("run_id", "region", "batch_no", "n", "delivered")
    assert_same(got, odd, outputs.BATCH_SIZES_SQL)


def test_stored_order_across_files(spark):
    from casaflux.sources.tables import read_region_lines, with_stored_order
    folder = _scratch()
    rows = [(f"r{i:03d}",) for i in range(300)]
    spark.createDataFrame(rows, "region string").coalesce(1).repartition(3).sortWithinPartitions("region") \
        .write.parquet(folder + "/t")
    df = with_stored_order(spark.read.parquet(folder + "/t"))
    files = sorted(glob.glob(folder + "/t/part-*.parquet"))
    import pyarrow.parquet as pq
    want = [v for f in files for v in pq.read_table(f).column("region").to_pylist()]
    got = [r.region for r in df.orderBy("line_no").collect()]
    assert got == want and [r.line_no for r in df.orderBy("line_no").collect()] == list(range(300))
    with open(folder + "/regions.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("Valmorera\r\n\r\nA Coruña\nValmorera\n")
    lines = [(r.line_no, r.region) for r in read_region_lines(spark, folder + "/regions.txt").orderBy("line_no").collect()]
    assert lines == [(0, "Valmorera\r"), (1, "\r"), (2, "A Coruña"), (3, "Valmorera")]


def test_json_lines_responses_flatten_like_parquet(spark, odd):
    from casaflux.sources.tables import read_responses, table_path
    folder = _scratch() + "/responses_json"
    raw = read_responses(spark, table_path(odd, "responses"))
    raw.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(folder)
    from_json_lines = read_responses(spark, folder, fmt="json")
    assert_same_rows(rows_of_spark(flatten_responses(from_json_lines)), rows_of_spark(flatten_responses(raw)))

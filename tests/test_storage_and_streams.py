"""Stored tables survive reruns, and streams resume without losing or repeating rows."""

from __future__ import annotations

import csv
import os
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sylvan.jobs import ingest, streams
from sylvan.sources.schemas import DELIVERED_TREE_MEASUREMENTS
from sylvan.sources.tables import (
    STARTED,
    UnfinishedTable,
    csv_records,
    ingest_table,
    load_sites,
    note_ingest,
    read_source,
    table_path,
    write_by_site,
)
from sylvan.streaming.ingest import read_ingested, start_ingest

from .compare import rows
from .conftest import table_folder


def split_table(root: str, name: str, folder: str, parts: int) -> list[str]:
    """Write the rows of a raw table as ``parts`` files of a new folder; returns their paths."""
    table = pq.read_table(table_path(root, name))
    step = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def test_ingest_rerun_and_single_site_replace(spark, scratch):
    root = table_folder("sf0.001")
    store = os.path.join(scratch, "store")
    path = ingest_table(spark, table_path(root, "tree_measurements"), "tree_measurements", store)
    raw = read_source(spark, root, "tree_measurements")
    first = rows(load_sites(spark, path, "tree_measurements").toPandas())
    assert first == rows(raw.toPandas())
    ingest_table(spark, table_path(root, "tree_measurements"), "tree_measurements", store)
    assert rows(load_sites(spark, path, "tree_measurements").toPandas()) == first
    one_site = os.path.join(scratch, "one_site")
    raw.where(F.col("siteID") == "KOVA").limit(5).write.parquet(one_site)
    ingest_table(spark, one_site, "tree_measurements", store)
    stored = load_sites(spark, path, "tree_measurements")
    assert stored.where(F.col("siteID") == "KOVA").count() == 5
    assert rows(stored.where(F.col("siteID") != "KOVA").toPandas()) == rows(raw.where(F.col("siteID") != "KOVA").toPandas())
    assert load_sites(spark, path, "tree_measurements", []).count() == 0
    assert load_sites(spark, path, "tree_measurements", ["kova"]).count() == 0


def test_stopped_ingest_is_noticed_and_finished(spark, scratch):
    root = table_folder("odd")
    raw = read_source(spark, root, "tree_measurements")
    delivered = rows(raw.toPandas())
    sites = sorted(r.siteID for r in raw.select("siteID").distinct().collect() if r.siteID)
    store = os.path.join(scratch, "store")
    path = f"{store}/tree_measurements"
    # what a stopped ingest can leave: one site whole, one in part, the others not at all
    write_by_site(raw.where((F.col("siteID") == sites[0]) | (F.col("siteID") == sites[1]) & (F.col("row_id") % 2 == 0)), path)
    with pytest.raises(UnfinishedTable):
        load_sites(spark, path, "tree_measurements")
    for states in ({sites[0]: "complete", sites[1]: "partial"}, dict.fromkeys(sites, "complete")):
        found = ingest.finish_tree_ingest(spark, root, store).collect()
        assert {r.siteID: r.found for r in found} == {r.siteID: states.get(r.siteID, "missing" if len(states) == 2 else "complete") for r in found}
        assert all(r.n_stored == r.n_delivered for r in found)
        assert rows(load_sites(spark, path, "tree_measurements").toPandas()) == delivered
    # a later ingest of one site that stops leaves the other sites readable
    note_ingest(raw.where(F.col("siteID") == sites[1]).select("siteID").distinct(), path, STARTED)
    assert load_sites(spark, path, "tree_measurements", sites[:1]).count() > 0
    with pytest.raises(UnfinishedTable):
        load_sites(spark, path, "tree_measurements", sites[:2])


def test_site_slice_after_a_stopped_ingest(spark, scratch):
    raw = read_source(spark, table_folder("sf0.001"), "tree_measurements")
    raw.write.parquet(os.path.join(scratch, "tree_measurements.parquet"))
    path = f"{ingest.store_folder(spark, scratch)}/tree_measurements"
    note_ingest(raw.select("siteID").distinct(), path, STARTED)
    raw.limit(0).write.parquet(path)
    assert ingest.load_site_slice(spark, scratch).count() == raw.count()


def test_stream_ingest_resumes(spark, scratch):
    root = table_folder("odd")
    source = os.path.join(scratch, "arriving")
    staged = split_table(root, "tree_measurements", os.path.join(scratch, "staged"), 4)
    os.makedirs(source)
    target, checkpoint = os.path.join(scratch, "stored"), os.path.join(scratch, "ck")
    for batch in (staged[:2], staged[2:], []):
        for p in batch:
            os.rename(p, os.path.join(source, os.path.basename(p)))
        start_ingest(spark, source, "tree_measurements", target, checkpoint, max_files_per_trigger=1).awaitTermination()
    got = read_ingested(spark, target, "tree_measurements")
    assert rows(got.toPandas()) == rows(read_source(spark, root, "tree_measurements").toPandas())


def test_csv_files_read_back_with_fixed_schema(spark, scratch):
    root = table_folder("odd")
    for name in ("tree_measurements", "litter_mass", "soil_samples"):
        raw = read_source(spark, root, name)
        folder = os.path.join(scratch, name)
        # CSV as field data arrives: ISO times with a UTC marker, text identifiers, empty cells for NULL
        out = raw
        for f in raw.schema.fields:
            if f.dataType.typeName() == "timestamp_ntz":
                out = out.withColumn(f.name, F.date_format(f.name, "yyyy-MM-dd'T'HH:mm:ss'Z'"))
        (out.write.option("header", True).option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False).csv(folder))
        from sylvan.sources.tables import read_table
        back = read_table(spark, folder, name, fmt="csv")
        assert back.schema == raw.schema
        assert rows(back.toPandas()) == rows(raw.toPandas())


def test_csv_files_with_different_columns_are_read_by_name(spark, scratch):
    from sylvan.sources.tables import read_table

    # made-up deliveries of one table: another column order, and a column of the laboratory's own in the middle
    files = {"first file.csv": "row_id,siteID,trapID,setDate,dryMass\n1,0371,T_1,2020-03-08T14:30Z,1.5\n",
             "second.csv": "dryMass,trapID,siteID,setDate,row_id\n2.5,T_2,0371,2020-03-08T02:30:00,2\n",
             "third.csv": "row_id,siteID,labNote,trapID,setDate,dryMass\n3,0371,wet,T_3,2020-03-08,3.5\n"}
    for name, text in files.items():
        with open(os.path.join(scratch, name), "w") as file:
            file.write(text)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = read_table(spark, scratch, "litter_mass", fmt="csv").orderBy("row_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [(r.siteID, r.trapID, r.dryMass) for r in got] == [("0371", "T_1", 1.5), ("0371", "T_2", 2.5), ("0371", "T_3", 3.5)]
    # 02:30 does not exist on that day in New York
    assert [r.setDate.strftime("%d %H:%M") for r in got] == ["08 14:30", "08 02:30", "08 00:00"]


def test_csv_text_comes_back_unchanged(spark, scratch):
    texts = ['say "hi"', "two\nlines", "two\r\nlines", " spaces ", "", None, "back\\slash\\", '"', "a,b", "007", "é\t", '""', "#", "\n"]
    records = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "row_id long, plantStatus string").coalesce(1)
    # made-up deliveries: one with the columns in another order, and one that lacks the text
    for columns, name in ((["row_id", "plantStatus"], "a"), (["plantStatus", "row_id"], "b"), (["row_id"], "c")):
        (records.select(*columns, F.lit("x").alias("labNote")).write.option("header", True).option("escape", '"')
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(f"{scratch}/{name}"))
    for name in "abc":
        for file in os.listdir(f"{scratch}/{name}"):
            if file.endswith(".csv"):
                os.rename(f"{scratch}/{name}/{file}", f"{scratch}/{name}.csv")
    got = Counter((r.row_id, r.plantStatus) for r in ingest.stack_delivered_files(spark, f"{scratch}/*.csv").collect())
    assert got == Counter([*enumerate(texts)] * 2 + [(k, None) for k in range(len(texts))])


def test_short_csv_records_are_no_malformed_ones(spark, scratch):
    """A file with fewer columns than could be read gives no error for each record, and its quoted cells stay whole."""
    draw = random.Random(5)  # texts made up for this test
    texts = ["".join(draw.choices(["a", "7", " ", ",", '"', "\n", "\\", "é"], k=draw.randint(1, 12))) for _ in range(3000)]
    with open(f"{scratch}/remarks.csv", "w", newline="") as file:
        cells = csv.writer(file, quoting=csv.QUOTE_ALL, lineterminator="\n")
        cells.writerows([["row_id", "plantStatus", "labNote", "remarks"], *[[k, text, text[::-1], text + "x"] for k, text in enumerate(texts)]])
    read = csv_records(spark.read.option("mode", "FAILFAST"), f"{scratch}/*.csv", DELIVERED_TREE_MEASUREMENTS)
    assert {(r.row_id, r.plantStatus, r.remarks) for r in read.collect()} == {(str(k), text, text + "x") for k, text in enumerate(texts)}
    assert read.count() == len(texts)


def test_csv_stream_ingest_matches_batch_read(spark, scratch):
    root = table_folder("odd")
    raw = read_source(spark, root, "litter_mass")
    source = os.path.join(scratch, "arriving")
    out = raw
    for f in raw.schema.fields:
        if f.dataType.typeName() == "timestamp_ntz":
            out = out.withColumn(f.name, F.date_format(f.name, "yyyy-MM-dd'T'HH:mm'Z'"))
    (out.repartition(3).write.option("header", True).option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(source))
    target, checkpoint = os.path.join(scratch, "stored"), os.path.join(scratch, "ck")
    start_ingest(spark, source, "litter_mass", target, checkpoint, fmt="csv", name_filter="*.csv").awaitTermination()
    got = read_ingested(spark, target, "litter_mass")
    expected = raw.withColumn("setDate", F.date_trunc("minute", "setDate")).withColumn(
        "collectDate", F.date_trunc("minute", "collectDate"))
    assert rows(got.toPandas()) == rows(expected.toPandas())


def test_site_codes_stay_text(spark, scratch):
    # 0371 is a made-up site code that would be read back as a number
    raw = read_source(spark, table_folder("sf0.001"), "tree_measurements").limit(20).withColumn("siteID", F.lit("0371"))
    raw.write.parquet(os.path.join(scratch, "tree_measurements.parquet"))
    assert ingest.load_site_slice(spark, scratch, ["0371"]).count() == 20
    assert {r.siteID for r in streams.tree_measurements_stream_ingest(spark, scratch).collect()} == {"0371"}

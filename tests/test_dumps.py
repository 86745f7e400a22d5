"""Dump parsing on hand-made files: headers, blocks, dirty lines and splits."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ratingscope.plans.ingest import (
    ingest_dumps_if_missing, ingest_new_dump_files, ingest_rating_dumps)
from ratingscope.sources import dumps

# Made-up dump files for the test.
FILE_1 = ["10:", "1,5,2005-06-30", "2,3,2005-07-01", "3,4,2005-11-15", "20:", "30:",
          "1,2,2005-11-16"]
FILE_2 = ["40:", "2,1,2005-12-31", "3,5,2004-01-09"]
# Dirty lines: a rating before any header, a bad header and its block, a blank line, CRLF, junk.
DIRTY = ["9,9,2005-07-02", "12x:", "4,4,2005-07-03", "50:\r", "5,3,2005-08-01\r", "",
         "6,2,2005-02-31", "7,1,2005-09-09,web", "#" + "x" * 40, ":", "8,5,2005-10-10"]


def _write(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", newline="") as fh:
        fh.write("\n".join(lines))


def _lines_table(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def test_fixture_blocks_and_cutoff(spark, workdir):
    _write(workdir, "combined_data_1.txt", FILE_1)
    _write(workdir, "combined_data_2.txt", FILE_2)
    out = ingest_rating_dumps(spark, workdir, workdir + "-out", "combined_data_*", cutoff=None)
    assert out.count() == 6
    kept = ingest_rating_dumps(spark, workdir, workdir + "-out", "combined_data_*")
    got = sorted((r.user, r.item, r.rating, str(r.date)) for r in kept.collect())
    assert got == [(1, 30, 2.0, "2005-11-16"), (2, 10, 3.0, "2005-07-01"),
                   (2, 40, 1.0, "2005-12-31"), (3, 10, 4.0, "2005-11-15")]


def test_no_matching_file_stops(spark, workdir):
    _write(workdir, "other.txt", FILE_1)
    with pytest.raises(FileNotFoundError):
        ingest_rating_dumps(spark, workdir, workdir + "-out", "combined_data_*")


def test_dirty_lines_reasons(spark):
    c = dumps.classify_lines(_lines_table(spark, {"d.txt": DIRTY}))
    kinds = [r.kind for r in c.orderBy("line_no").collect()]
    assert kinds == ["before_header", "bad_header", "under_bad_header", "header", "rating",
                     "empty", "malformed", "malformed", "malformed", "bad_header",
                     "under_bad_header"]
    rows = dumps.rating_rows_of(c).collect()
    assert [(r.user, r.item, r.rating) for r in rows] == [(5, 50, 3.0)]


def test_file_counts_law(spark):
    lines = _lines_table(spark, {"a.txt": FILE_1 + DIRTY, "b.txt": FILE_2})
    for r in dumps.dump_file_counts(lines, "2005-06-30").collect():
        assert r.n_lines == r.n_valid + r.n_rejected + r.n_blocks
    a = [r for r in dumps.dump_file_counts(lines, None).collect() if r.file_name == "a.txt"][0]
    assert a.n_blocks == 4 and a.n_empty_blocks == 1


def test_text_files_equal_lines_table_for_any_split_size(spark, workdir):
    big = ["10:"] + [f"{u},{1 + u % 5},2005-07-{1 + u % 28:02d}" for u in range(3000)]
    big += ["11:"] + [f"{u},3,2005-08-01\r" for u in range(500)] + ["12x:", "1,1,2005-09-09"]
    files = {"combined_data_1.txt": big, "combined_data_2.txt": DIRTY + FILE_2}
    for name, lines in files.items():
        _write(workdir, name, lines)
    want = sorted(dumps.rating_rows_of(dumps.classify_lines(_lines_table(spark, files)))
                  .collect())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        raw = dumps.read_dump_files(spark, workdir, "combined_data_*")
        assert raw.rdd.getNumPartitions() > 4
        classified = dumps.classify_dump_text(raw)
        got = sorted(dumps.rating_rows_of(classified).collect())
        numbered = classified.groupBy("file_name").agg(F.max("line_no"), F.count("*")).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == want
    assert all(r[1] == r[2] == len(files[r[0]]) for r in numbered)


@settings(max_examples=15, deadline=None)
@given(st.integers(min_value=1, max_value=40))
def test_lines_table_independent_of_segment_size(spark, seg):
    lines = _lines_table(spark, {"a.txt": FILE_1 + DIRTY + FILE_2, "b.txt": DIRTY})
    want = sorted(dumps.flatten_rating_blocks(lines).collect())
    assert sorted(dumps.flatten_rating_blocks(lines, segment_lines=seg).collect()) == want


def test_if_missing_reuses_complete_table(spark, workdir):
    _write(workdir, "combined_data_1.txt", FILE_1)
    dest = workdir + "-stored"
    first = ingest_dumps_if_missing(spark, workdir, dest, "combined_data_*").count()
    _write(workdir, "combined_data_2.txt", FILE_2)
    assert ingest_dumps_if_missing(spark, workdir, dest, "combined_data_*").count() == first
    refreshed = ingest_dumps_if_missing(spark, workdir, dest, "combined_data_*", refresh=True)
    assert refreshed.count() == first + 1
    os.remove(os.path.join(dest, "_SUCCESS"))
    assert ingest_dumps_if_missing(spark, workdir, dest, "combined_data_*").count() == first + 1


def test_incremental_ingest_adds_each_file_once(spark, workdir):
    dest = workdir + "-incremental"
    _write(workdir, "combined_data_1.txt", FILE_1)
    ingest_new_dump_files(spark, workdir, dest, "combined_data_*")
    _write(workdir, "combined_data_2.txt", FILE_2)
    ingest_new_dump_files(spark, workdir, dest, "combined_data_*")
    # A rerun, as after a stop, adds nothing.
    out = ingest_new_dump_files(spark, workdir, dest, "combined_data_*")
    got = sorted((r.source_file, r.user, r.item) for r in out.collect())
    assert got == [("combined_data_1.txt", 1, 30), ("combined_data_1.txt", 2, 10),
                   ("combined_data_1.txt", 3, 10), ("combined_data_2.txt", 2, 40)]


def test_incremental_ingest_recovers_when_ledger_was_not_written(spark, workdir):
    dest = workdir + "-crash"
    _write(workdir, "combined_data_1.txt", FILE_1)
    ingest_new_dump_files(spark, workdir, dest, "combined_data_*")
    # Simulate a stop after the data was written but before the ledger recorded the file.
    ledger = os.path.join(dest, "_ingested_files")
    for f in os.listdir(ledger):
        os.remove(os.path.join(ledger, f))
    os.rmdir(ledger)
    out = ingest_new_dump_files(spark, workdir, dest, "combined_data_*")
    assert out.count() == 3


def test_line_ends_and_large_ids_follow_the_rules(spark):
    lines = ["12\r:", "1,5,2005-07-01", "7:", "1,5,2005-07-01\r\r", "3000000000,5,2005-07-01", "2,4,2005-07-02\r"]
    table = spark.createDataFrame([("f", k, x) for k, x in enumerate(lines, 1)],
                                  "file_name string, line_no long, line string")
    from ratingscope.sources.dumps import classify_lines
    kinds = [r.kind for r in classify_lines(table).orderBy("line_no").collect()]
    assert kinds == ["bad_header", "under_bad_header", "header", "malformed", "malformed", "rating"]


def test_ingest_survives_files_without_recent_ratings(spark, workdir):
    import os
    from ratingscope.plans import ingest
    folder, dest = f"{workdir}/in", f"{workdir}/out"
    os.makedirs(folder)
    write = lambda name, text: open(f"{folder}/{name}", "w").write(text)
    write("006", "1:\n5,3,2001-01-01\n")
    run = lambda: [tuple(r) for r in ingest.ingest_new_dump_files(spark, folder, dest, "*").collect()]
    assert ingest.ingest_rating_dumps(spark, folder, f"{workdir}/all", "*").count() == 0
    assert run() == [] and run() == []
    write("007", "2:\n5,3,2005-12-01\n")
    assert [r[4] for r in run()] == ["007"] and [r[4] for r in run()] == ["007"]
    os.makedirs(f"{workdir}/stopped/_ingested_files/_temporary")
    assert len(ingest.ingest_new_dump_files(spark, folder, f"{workdir}/stopped", "*").collect()) == 1

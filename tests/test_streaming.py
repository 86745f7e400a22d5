"""Streams: restarts lose and repeat nothing, and the final state equals the batch jobs."""

import datetime as dt
import os
from ratingscope.plans.ingest import ingest_rating_dumps
from ratingscope.streaming import dumps as ds
from tests.test_dumps import DIRTY, FILE_1, FILE_2, _write


def test_dump_stream_resumes_and_matches_batch(spark, workdir):
    src, landing = workdir + "/src", workdir + "/landing"
    os.makedirs(landing)
    files = {"combined_data_1.txt": FILE_1, "combined_data_2.txt": FILE_2,
             "combined_data_3.txt": DIRTY}
    for name, lines in files.items():
        _write(src, name, lines)
    dest, ckpt = workdir + "/table", workdir + "/ckpt"
    for name in ["combined_data_2.txt", "combined_data_1.txt", "combined_data_3.txt"]:
        _write(landing, name, files[name])
        # A new start each time: progress comes from the checkpoint.
        q = ds.start_dump_ingest(spark, landing, dest, ckpt, "combined_data_*", cutoff=None,
                                 available_now=True)
        q.awaitTermination()
    got = sorted(tuple(r) for r in ds.read_ingested(spark, dest).drop("source_file").collect())
    want = sorted(tuple(r) for r in ingest_rating_dumps(spark, src, workdir + "/batch",
                                                         "combined_data_*", None).collect())
    assert got == want and len(got) == 7

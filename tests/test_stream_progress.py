"""Progress of the continuous refresh, with stops in the middle of a micro-batch."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from admitlake.schemas import APPLICANTS
from admitlake.sources import applicants_table as A
from admitlake.streaming import refresh_stream
from admitlake.streaming.progress import read_progress
from test_incremental import _dictionary, _made_up_pages


class Stopped(Exception):
    """The made-up reason for a stop."""


@pytest.mark.parametrize("stop_at", ["append_rows", "note_batch"])
def test_stop_within_a_batch_leaves_one_right_row(spark, monkeypatch, stop_at):
    """The first run stops before or after the rows are appended; the second one finishes the batch."""
    folder = tempfile.mkdtemp(prefix="progress-")
    table, landing, progress = (os.path.join(folder, name) for name in ("applicants", "landing", "progress"))
    spark.createDataFrame([], APPLICANTS).write.parquet(table)
    pages = _made_up_pages(spark)
    pages.where(F.col("fetch_id") <= 3).write.parquet(landing)
    run = lambda: refresh_stream.run_refresh_stream(
        spark, landing, table, _dictionary(spark, ["Northfield University"]), _dictionary(spark, ["Physics"]),
        os.path.join(folder, "checkpoint"), os.path.join(folder, "quarantine"), progress_path=progress)
    assert read_progress(spark, progress).count() == 0

    def stop(*args):
        if stop_at == "append_rows" or args[2] == refresh_stream.FINISHED:
            raise Stopped
        return note(*args)

    note = refresh_stream.note_batch
    with monkeypatch.context() as patched:
        patched.setattr(*((A, "append_rows") if stop_at == "append_rows" else (refresh_stream, "note_batch")), stop)
        with pytest.raises(Exception, match="Stopped"):
            run()
    assert read_progress(spark, progress).count() == 0
    run()
    figures = [tuple(r)[2:] for r in read_progress(spark, progress).collect()]
    assert figures == [(3, 5, 1, 1, 3)]
    assert sorted(r.p_id for r in A.read_table(spark, table).collect()) == [1, 2, 3]
    pages.where(F.col("fetch_id") == 4).write.mode("append").parquet(landing)
    run()
    run()
    figures = [tuple(r)[2:] for r in read_progress(spark, progress).orderBy("batch_id").collect()]
    assert figures == [(3, 5, 1, 1, 3), (1, 2, 0, 2, 0)]


def test_named_table_is_dropped_and_recreated(spark):
    name = "applicants_of_this_test"
    assert A.describe_table(spark, name) == (False, None, None)
    A.drop_table(spark, name)
    A.reset_table(spark, name)
    spark.createDataFrame([(1, *[None] * 14)], APPLICANTS).write.insertInto(name)
    assert A.describe_table(spark, name) == (True, 1, APPLICANTS.fieldNames())
    A.reset_table(spark, name)
    assert A.describe_table(spark, name) == (True, 0, APPLICANTS.fieldNames())
    assert spark.table(name).schema == spark.createDataFrame([], APPLICANTS).schema or \
        [f.dataType for f in spark.table(name).schema] == [f.dataType for f in APPLICANTS]
    A.drop_table(spark, name)
    A.drop_table(spark, name)
    assert A.describe_table(spark, name) == (False, None, None)

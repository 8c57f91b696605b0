"""Independent jobs side by side."""

from threading import Barrier

import pytest

from docsync.functions.parallel import side_by_side


def test_jobs_run_together_and_results_keep_their_order(spark):
    together = Barrier(2, timeout=60)

    def rows(n):
        together.wait()
        return spark.range(n).count()

    assert side_by_side(spark, rows, [3, 1, 2, 5]) == [3, 1, 2, 5]


def test_an_error_is_raised_once_no_job_is_running(spark):
    done = []

    def work(n):
        if not n:
            raise ValueError("made up")
        done.append(spark.range(n).count())

    with pytest.raises(ValueError, match="made up"):
        side_by_side(spark, work, [0, 7])
    assert done in ([], [7])

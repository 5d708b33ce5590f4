import threading

from failcast.plans.reports import _write_sections
from failcast.sources.tables import load


def test_sections_run_side_by_side(spark, tmp_path):
    both = threading.Barrier(2, timeout=60)

    def section(rows):
        def job(t):
            both.wait()  # fails unless the other section has begun too
            return t.spark.range(rows)
        return job

    index = _write_sections(load(spark, str(tmp_path)), "numbers", {"three": section(3), "five": section(5)})
    assert [(r["section"], r["rows"]) for r in index.collect()] == [("three", 3), ("five", 5)]

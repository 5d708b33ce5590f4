"""Jobs with reference SQL must return the same rows as DuckDB on the test tables."""

import os

import duckdb
import pytest

from failcast import jobs
from failcast.plans.sql import available, reference_sql

TABLES = ("readouts", "specs", "tte", "eval_labels", "scored_vehicles", "score_requests")


def rows_of(cols, rows):
    def key(r):
        return tuple("" if v is None else (round(v, 6) if isinstance(v, float) else v) for v in r)
    return sorted((tuple(r) for r in rows), key=lambda r: tuple(map(str, key(r))))


@pytest.mark.parametrize("name", available())
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, data_dir, name, dataset):
    folder = os.path.join(data_dir, dataset)
    df = getattr(jobs, name)(spark, folder)
    cols = df.columns
    got = rows_of(cols, [[r[c] for c in cols] for r in df.collect()])
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t + '.parquet')}')")
    cur = con.execute(reference_sql(name))
    dcols = [d[0] for d in cur.description]
    want = rows_of(cols, [[r[dcols.index(c)] for c in cols] for r in cur.fetchall()])
    assert len(got) == len(want)
    for a, b in zip(got, want):
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert x == y or abs(x - y) <= 1e-9 * max(1.0, abs(x), abs(y))
            else:
                assert x == y

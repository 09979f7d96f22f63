"""Shared line removal against a plain version and SQL. The texts are made up for the tests."""

import os
from collections import defaultdict

import duckdb
import pytest

from riskpanel.llm import queries, shared_lines
from tests.frames import assert_same

LINE, OTHER = "All rights reserved by the Example Company.", "É" * 40
ROWS = ([(i, f"  {LINE.upper()}\t\nown line {i}\n{LINE}") for i in range(1, 7)] + [(i, f"{OTHER}\n{'x' * 39}") for i in range(4, 8)]
        + [(20 + i, f"{'x' * 39}\n\r{OTHER}é\n") for i in range(6)] + [(None, LINE), (None, None), (30, ""), (6, LINE), (7, "\n" + "y" * 100_000)])


def plain(rows, least_length=40, least_docs=5):
    key = {n: [line.strip(" \t\n\v\f\r").translate({c: c + 32 for c in range(65, 91)}) for line in (t or "").split("\n")]
           for n, (_, t) in enumerate(rows)}
    holders = defaultdict(set)
    for n, keys in key.items():
        for k in keys:
            if len(k) >= least_length:
                holders[k].add(n)
    last = {k: max((rows[n][0] for n in ns if rows[n][0] is not None), default=None)
            for k, ns in holders.items() if len(ns) >= least_docs}
    out = []
    for n, (i, text) in enumerate(rows):
        lines = (text or "").split("\n")
        kept = [line for line, k in zip(lines, key[n]) if k not in last or last[k] == i]
        out.append((str(i), "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out)


@pytest.mark.parametrize("bits", [shared_lines.MAX_BITS, 1 << 16])
def test_equals_the_plain_version(spark, monkeypatch, bits):
    monkeypatch.setattr(shared_lines, "MAX_BITS", bits)
    docs = spark.createDataFrame([(i, t, 1, 2, "x") for i, t in ROWS], "doc_id long, text string, row int, n_lines int, id string")
    got = shared_lines.drop_shared_lines(docs.repartition(5)).collect()
    assert sorted((str(r.doc_id), r.text, r.n_lines, r.n_dropped) for r in got) == plain(ROWS)


def test_empty_table_and_names(spark):
    docs = spark.createDataFrame([], "key string, body string")
    got = shared_lines.drop_shared_lines(docs, "key", "body")
    assert got.columns == ["key", "text", "n_lines", "n_dropped"] and got.count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_its_sql(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    con = duckdb.connect()
    con.execute(f"create view documents as select * from read_parquet('{folder}/documents.parquet')")
    assert_same(queries.shared_lines_removed(spark, folder), con, queries.SHARED_LINES_SQL, ["doc_id"])

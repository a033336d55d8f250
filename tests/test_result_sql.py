"""Queries with result SQL, compared with DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from boardwalk.plans import audits, browse, feed, semantic
from tests.conftest import data_dir

CASES = {
    "latest_ingest_run": (browse.latest_ingest_run, browse.LATEST_INGEST_RUN_SQL),
    "latest_embedding_run": (browse.latest_embedding_run, browse.LATEST_EMBEDDING_RUN_SQL),
    "distinct_companies": (browse.distinct_companies, browse.DISTINCT_COMPANIES_SQL),
    "filter_company": (browse.filter_company, browse.FILTER_COMPANY_SQL),
    "board_registry": (feed.board_registry, feed.BOARD_REGISTRY_SQL),
    "invalidate_hashes": (audits.invalidate_hashes, audits.INVALIDATE_HASHES_SQL),
    "posting_detail_fetch": (audits.posting_detail_fetch, audits.POSTING_DETAIL_FETCH_SQL),
    "cascade_delete": (audits.cascade_delete, audits.CASCADE_DELETE_SQL),
    "cosine_scores": (semantic.cosine_scores, semantic.COSINE_SCORES_SQL),
}


def _duck(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for f in os.listdir(folder):
        if f.endswith(".parquet"):
            con.execute(f"CREATE VIEW {f[:-8]} AS SELECT * FROM read_parquet('{os.path.join(folder, f)}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_result_sql(spark, name, folder):
    fn, sql = CASES[name]
    d = data_dir(folder)
    cols, want = _duck(d, sql)
    got_df = fn(spark, d)
    assert got_df.columns == cols
    got = sorted((tuple(_norm(x) for x in r) for r in got_df.collect()), key=repr)
    want = sorted((tuple(_norm(x) for x in r) for r in want), key=repr)
    assert got == want

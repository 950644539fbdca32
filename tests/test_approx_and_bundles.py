"""Approximate counts within their bounds; task bundles read back."""

import zipfile

import duckdb
import pytest

from boxloom.plans import reports
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1", "odd"])
def test_approx_top_labels_within_bounds(spark, dataset):
    root = data_dir(dataset)
    exact = dict(
        duckdb.sql(
            f"SELECT a.label_id, count(*) FROM read_parquet('{root}/annotations.parquet') a "
            f"JOIN read_parquet('{root}/box_labels.parquet') l ON l.id = a.label_id GROUP BY a.label_id"
        ).fetchall()
    )
    n = duckdb.sql(f"SELECT count(*) FROM read_parquet('{root}/annotations.parquet')").fetchall()[0][0]
    got = reports.approx_top_labels(spark, root).orderBy("rank").collect()
    assert 1 <= len(got) <= 5 and [r.rank for r in got] == list(range(1, len(got) + 1))
    for r in got:
        assert r.label_id in exact and abs(r.approx_count - exact[r.label_id]) <= 0.005 * n
    fifth = sorted(exact.values(), reverse=True)[min(4, len(exact) - 1)]
    must = {label for label, c in exact.items() if c > fifth + 0.01 * n}
    assert must <= {r.label_id for r in got}
    counts = [r.approx_count for r in got]
    assert counts == sorted(counts, reverse=True)

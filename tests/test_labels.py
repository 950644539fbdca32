"""Label catalogue rules compared with plain Python string handling."""

import duckdb
import pytest

from boxloom.plans import audits, reports
from tests.conftest import data_dir


def _labels(root):
    return duckdb.sql(f"SELECT id, name FROM read_parquet('{root}/box_labels.parquet')").fetchall()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_labels_by_name_is_code_point_order(spark, dataset):
    root = data_dir(dataset)
    got = [r.id for r in reports.labels_by_name(spark, root).orderBy("rank").collect()]
    want = [i for i, _ in sorted(_labels(root), key=lambda r: (r[1], r[0]))]
    assert got == want


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_label_name_conflicts_match_python(spark, dataset):
    root = data_dir(dataset)
    rows = _labels(root)
    want = set()
    for a_id, a in rows:
        for b_id, b in rows:
            if a_id < b_id and a != b and a.strip().lower() == b.strip().lower():
                want.add((a_id, b_id, a, b))
    got = {tuple(r) for r in audits.label_name_conflicts(spark, root).collect()}
    assert got == want

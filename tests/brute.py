"""Plain sequential versions of the ordered change jobs, for comparison."""

from __future__ import annotations

import pandas as pd


def _none(v):
    if v is None:
        return None
    if not isinstance(v, (dict, list, tuple)) and pd.isna(v):
        return None
    return v


def replay_annotation_edits(edits: pd.DataFrame, annotations: pd.DataFrame, image_ids: set):
    rows = {int(r.id): (r.image_id, r.label_id, r.bounding_box) for r in annotations.itertuples()}
    log = edits.drop_duplicates("seq").sort_values("seq")
    rejects = {}
    for e in log.itertuples():
        op = e.op
        if op not in ("add", "delete"):
            rejects[int(e.seq)] = (op, "invalid_request")
            continue
        if op == "add":
            box = _none(e.bounding_box)
            if _none(e.label_id) is None or box is None or any(_none(box.get(k)) is None for k in ("x", "y", "width", "height")):
                rejects[int(e.seq)] = (op, "invalid_request")
                continue
            if _none(e.image_id) is None or int(e.image_id) not in image_ids:
                rejects[int(e.seq)] = (op, "unknown_image")
                continue
            nid = (max(rows) if rows else 0) + 1
            rows[nid] = (int(e.image_id), int(e.label_id), box)
        else:
            if _none(e.annotation_id) is None:
                rejects[int(e.seq)] = (op, "invalid_request")
                continue
            t = int(e.annotation_id)
            if t not in rows:
                rejects[int(e.seq)] = (op, "unknown_annotation")
                continue
            del rows[t]
    return rows, rejects


def replay_label_edits(edits: pd.DataFrame, labels: pd.DataFrame, used: set):
    rows = {int(r.id): r.name for r in labels.itertuples()}
    log = edits.drop_duplicates("seq").sort_values("seq")
    rejects = {}
    for e in log.itertuples():
        op = e.op
        if op not in ("add", "delete"):
            rejects[int(e.seq)] = (op, "invalid_request")
            continue
        if op == "add":
            if _none(e.name) is None:
                rejects[int(e.seq)] = (op, "invalid_request")
                continue
            if any(n.lower() == e.name.lower() for n in rows.values()):
                rejects[int(e.seq)] = (op, "exists")
                continue
            rows[(max(rows) if rows else 0) + 1] = e.name
        else:
            if _none(e.label_id) is None:
                rejects[int(e.seq)] = (op, "invalid_request")
                continue
            t = int(e.label_id)
            if t not in rows:
                rejects[int(e.seq)] = (op, "unknown_label")
            elif t in used:
                rejects[int(e.seq)] = (op, "in_use")
            else:
                del rows[t]
    return rows, rejects

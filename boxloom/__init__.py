"""boxloom: Spark jobs for preparing and analysing bounding-box image datasets.

The library works on four core tables (tasks, images, annotations and the
label catalogue ``box_labels``) plus queued change logs, region-processing
requests and an inbox of uploaded ZIP archives.  Every job is a DataFrame
transformation; Python runs on executors only where pixels, ZIP members or
file formats have to be decoded or encoded.
"""

__all__ = ["schemas", "tables"]

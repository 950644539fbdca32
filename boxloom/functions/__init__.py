"""Scalar column expressions: box geometry, file names, text codecs.

Every function takes and returns ``Column`` objects built from Spark's own
expressions, so they stay inside whole-stage code generation.
"""

"""Column expressions: time zones and boundaries, JSON documents, text, numbers and lists.

Every helper returns a native Spark `Column`, so the work stays inside whole-stage codegen.
"""

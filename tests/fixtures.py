"""Small hand-built raw tables with the real schemas (read from the smallest data folder).

All values here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

from tests.conftest import data_dir

_SCHEMAS = {}


def schema(spark, table: str):
    if table not in _SCHEMAS:
        _SCHEMAS[table] = spark.read.parquet(f"{data_dir('0.001')}/{table}.parquet").schema
    return _SCHEMAS[table]


def make(spark, table: str, rows: list[dict]):
    sch = schema(spark, table)
    names = [f.name for f in sch.fields]
    for r in rows:
        unknown = set(r) - set(names)
        assert not unknown, f"{table} has no columns {unknown}"
    data = [tuple(_cell(r.get(n)) for n in names) for r in rows]
    return spark.createDataFrame(data, sch)


def _cell(v):
    if isinstance(v, (dict, list)):
        return json.dumps(v)
    return v


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def install(install_id: str, shop: str, created: str, **extra) -> dict:
    """An eligible, live install document unless `extra` says otherwise."""
    row = {
        "install_id": install_id,
        "shop_subdomain": shop,
        "created_at": ts(created),
        "status": "active",
        "provider": "shopify",
        "shopify": {"plan_name": "basic", "currency": "USD", "created_at": "2020-01-01T00:00:00Z"},
        "billing": {"plan_name": "pro", "plan_price": "10", "plan_interval": "every_30_days"},
        "analytics": {"orders": {"gmv": 100.0}, "initial": {"orders_gmv": 50.0}},
        "entitlements": [],
        "meta": [],
        "is_deleted": False,
        "loaded_at": ts(created),
    }
    row.update(extra)
    return row

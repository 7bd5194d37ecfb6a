"""Connected components, books of business and client name resolution against a plain
union-find over the same rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import types as T

from vetline import jobs
from vetline.functions.names import name_key_text
from vetline.operators.components import connected_components
from vetline.plans import entities


class UnionFind:
    def __init__(self):
        self.parent = {}

    def add(self, x):
        self.parent.setdefault(x, x)

    def find(self, x):
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def union(self, a, b):
        self.add(a)
        self.add(b)
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)

    def groups(self):
        out = {}
        for x in self.parent:
            out.setdefault(self.find(x), []).append(x)
        return out


def _utf8_min(values):
    return min(values, key=lambda v: v.encode("utf-8"))


def _blank(v):
    return v is None or v.replace(" ", "") == ""


def test_components_of_chain_star_and_isolated_nodes(spark):
    # A long chain needs many rounds of plain label propagation; the star has a hub.
    chain = [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(60)]
    star = [("hub", f"s{i}") for i in range(30)]
    loops = [("x", "x"), ("y", "z"), ("z", "y")]
    edges = spark.createDataFrame(chain + star + loops, "src string, dst string")
    nodes = spark.createDataFrame([("lonely",), ("hub",)], "node string")
    got = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    uf = UnionFind()
    for a, b in chain + star + loops:
        uf.union(a, b)
    uf.add("lonely")
    want = {}
    for members in uf.groups().values():
        for m in members:
            want[m] = min(members)
    assert got == want


def test_components_of_empty_graph(spark):
    edges = spark.createDataFrame([], "src string, dst string")
    assert connected_components(edges).collect() == []


def _record_schema():
    from vetline.spec import record_schema
    return record_schema()


def _records(spark, rows):
    """Made-up records for the test: (contract_id, client_name, broker) each."""
    schema = _record_schema()
    field_names = [f.name for f in schema["fields"].dataType.fields]
    data = []
    for i, (cid, client, broker) in enumerate(rows):
        values = {n: "x" for n in field_names}
        values.update(coverage_limit="100", deductible="10", copay="0",
                      contract_id=cid, client_name=client, broker=broker)
        row = {f.name: None for f in schema.fields}
        row.update(file_name=f"f{i}.json", run_id="r1", fields=values)
        data.append(row)
    return spark.createDataFrame(data, schema)


ODD_ROWS = [
    ("C1", "Acme Health", "Bolt Brokers"),
    ("C2", "ACME  health ", "Bolt Brokers"),
    ("C3", "Ａｃｍｅ Health d/b/a Roadrunner", "Crane & Co"),
    ("C4", "Zeta Trust", " Crane & Co"),
    ("C4", "Zeta Trust Fund", "Delta"),
    (" C5", "Ōmega", "Echo"),
    ("C5 ", "omega", "Echo"),
    ("C6", "!!!", "Foxtrot"),
    ("C7", "???", "Foxtrot"),
    ("C8", "   ", "Golf"),
    (None, "Lonely Client", "Hotel"),
    ("", "Another", "Hotel"),
    ("C9", "Straße Group", "India"),
    ("C10", "STRASSE group", None),
    ("C11", "Tab\tName", "Juliet"),
    ("C1", "Acme Health", "Bolt Brokers"),
]


def _expected_resolution(rows):
    uf = UnionFind()
    for cid, client, _ in rows:
        if _blank(client):
            continue
        uf.add(("n", client))
        key = name_key_text(client)
        if key:
            uf.union(("n", client), ("k", key))
        if not _blank(cid):
            uf.union(("n", client), ("c", cid.strip(" ")))
    out = {}
    for members in uf.groups().values():
        names = [m[1] for m in members if m[0] == "n"]
        for n in names:
            out[n] = (_utf8_min(names), len(names))
    return out


def test_client_name_resolution_on_made_up_rows(spark):
    got = entities.client_name_resolution(_records(spark, ODD_ROWS))
    got = {r.client_name: (r.entity, r.names) for r in got.collect()}
    assert got == _expected_resolution(ODD_ROWS)
    assert got["ACME  health "] == ("ACME  health ", 3)
    assert got["Ōmega"][1] == 2


def _expected_books(pairs):
    uf = UnionFind()
    for broker, client in pairs:
        uf.union("broker:" + broker.strip(" "), "client:" + client.strip(" "))
    out = {}
    for members in uf.groups().values():
        for m in members:
            kind, name = m.split(":", 1)
            out[(kind, name)] = (_utf8_min(members), len(members))
    return out


def test_broker_client_components_on_made_up_rows(spark):
    from vetline.operators.validation import curated, tagged_records
    valid = curated(tagged_records(_records(spark, ODD_ROWS)))
    got = {(r.kind, r.name): (r.component, r.size)
           for r in entities.broker_client_components(valid).collect()}
    pairs = [(b, c) for (cid, c, b) in ODD_ROWS
             if not _blank(c) and not _blank(b) and not _blank(cid)]
    assert got == _expected_books(pairs)


def _table_rows(base):
    table = pq.read_table(os.path.join(base, "extraction_records.parquet"),
                          columns=["fields"]).to_pylist()
    return [((r["fields"] or {}).get("contract_id"), (r["fields"] or {}).get("client_name"),
             (r["fields"] or {}).get("broker")) for r in table]


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_client_name_resolution_on_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    got = {r.client_name: (r.entity, r.names)
           for r in jobs.client_name_resolution(spark, base).collect()}
    assert got == _expected_resolution(_table_rows(base))


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_broker_client_components_on_tables(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    valid = jobs._tagged(spark, base).filter("validation_status = 'VALID'")
    pairs = [(r.broker, r.client_name) for r in valid.select("broker", "client_name").collect()]
    got = {(r.kind, r.name): (r.component, r.size)
           for r in jobs.broker_client_components(spark, base).collect()}
    assert got == _expected_books(pairs)
    assert T.LongType() == jobs.broker_client_components(spark, base).schema["size"].dataType

"""Entities behind the records: books of business and client name resolution.

Both are connected components over a graph Spark derives from the records. Links are
never enumerated pairwise: every name or party links to a shared key node (a normalised
name, a contract id, a counterparty), so a key used by a third of all rows adds one edge
per distinct partner rather than the square of their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetline.functions import is_blank, trim_spaces
from vetline.functions.names import name_key
from vetline.operators.components import component_sizes, connected_components


def broker_client_components(valid: DataFrame) -> DataFrame:
    """Brokers and clients joined by shared curated contracts.

    Nodes are 'broker:<name>' and 'client:<name>' (names trimmed of U+0020, case kept);
    each curated row links its broker to its client. One row per node: kind, name,
    component (smallest node string of its component, byte order) and size (its nodes).
    """
    pairs = valid.select(
        F.concat(F.lit("broker:"), trim_spaces("broker")).alias("src"),
        F.concat(F.lit("client:"), trim_spaces("client_name")).alias("dst")).distinct()
    labelled = component_sizes(connected_components(pairs))
    return labelled.select(
        F.substring_index("node", ":", 1).alias("kind"),
        F.expr("substr(node, instr(node, ':') + 1)").alias("name"),
        "component", F.col("size").cast("long").alias("size"))


# Node prefixes: names sort before every key node, so a component's smallest node is
# always one of its names.
_NAME, _KEY, _CONTRACT = "0", "1", "2"


def client_name_resolution(records: DataFrame) -> DataFrame:
    """Client name variants resolved into entities.

    Names are the non-blank client_name values exactly as written. Two names link when
    their matching keys (see `vetline.functions.names`) are equal and non-empty, or when
    they occur on records with the same non-blank contract_id (trimmed of U+0020).
    One row per distinct name: entity, the smallest name of its group in byte order, and
    names, the group's size.
    """
    named = records.select(F.col("fields.client_name").alias("name"),
                           trim_spaces("fields.contract_id").alias("contract_id")) \
        .filter(~is_blank("name"))
    names = named.select("name").distinct()
    keys = names.select("name", name_key(F.col("name")).alias("key"))
    by_key = keys.filter(F.col("key") != "").select(
        F.concat(F.lit(_NAME), "name").alias("src"), F.concat(F.lit(_KEY), "key").alias("dst"))
    by_contract = named.filter(~is_blank("contract_id")).select(
        F.concat(F.lit(_NAME), "name").alias("src"),
        F.concat(F.lit(_CONTRACT), "contract_id").alias("dst")).distinct()
    nodes = names.select(F.concat(F.lit(_NAME), "name").alias("node"))
    labelled = connected_components(by_key.unionByName(by_contract), nodes)
    labelled = labelled.withColumn("is_name", F.startswith("node", F.lit(_NAME)))
    sized = component_sizes(labelled, counted="is_name").filter("is_name")
    return sized.select(F.expr("substr(node, 2)").alias("client_name"),
                        F.expr("substr(component, 2)").alias("entity"),
                        F.col("size").cast("long").alias("names"))

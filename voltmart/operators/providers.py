"""Electric-utility provider lists: every named provider, and service networks.

A registration's utility field lists the providers serving its address. The
warehouse keeps only the first; these operators use the whole list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltmart.functions.keys import truncated_avg
from voltmart.functions.text import first_provider, provider_names
from voltmart.operators.components import connected_components
from voltmart.schemas import BEV_NAME, PHEV_NAME
from voltmart.session import ensure_checkpoint_dir


def provider_lists(staged: DataFrame, utility_col: str = "electric_utility") -> DataFrame:
    """Per row: the distinct provider names it lists and the name its first segment gives."""
    first = first_provider(F.col(utility_col))
    return staged.select(
        provider_names(utility_col).alias("names"),
        F.when(first != "", first).alias("first_name"),
    )


def utility_all_providers(lists: DataFrame) -> DataFrame:
    """Per provider name: rows naming it at all, and rows naming it first."""
    named = lists.select(F.explode("names").alias("ProviderName"), "first_name")
    return named.groupBy("ProviderName").agg(
        F.count(F.lit(1)).cast("long").alias("ListedRows"),
        F.count_if(F.col("ProviderName") == F.col("first_name")).cast("long").alias("FirstRows"),
    )


def registrations_by_listed_provider(rows: DataFrame, utility_col: str = "electric_utility") -> DataFrame:
    """Registrations, truncated average range and type counts per provider named anywhere in the list.

    ``rows`` are registrations that reach the fact table (cleaning filter
    passed, postal code present) with their raw utility list, range and
    canonical type. A registration listing a provider twice counts once.
    """
    named = rows.select(
        F.explode(provider_names(utility_col)).alias("ProviderName"), "ElectricRange", "ElectricVehicleType"
    )
    return named.groupBy("ProviderName").agg(
        F.count(F.lit(1)).cast("long").alias("Registrations"),
        truncated_avg("ElectricRange").alias("AvgElectricRange"),
        F.count_if(F.col("ElectricVehicleType") == BEV_NAME).cast("long").alias("BEVCount"),
        F.count_if(F.col("ElectricVehicleType") == PHEV_NAME).cast("long").alias("PHEVCount"),
    )


def provider_links(lists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Vertices (every name) and links of the provider graph, from one pass over the rows.

    A row listing n names links each of them to the smallest one: n - 1
    links per row instead of all n(n-1)/2 pairs, with the same connected
    groups. The distinct (smallest name, name) pairs are checkpointed once;
    a name paired with itself keeps names that are never listed with another.
    """
    pairs = (
        lists.filter(F.size("names") > 0)
        .select(F.array_min("names").alias("hub"), F.explode("names").alias("name"))
        .distinct()
        .checkpoint()
    )
    links = pairs.filter(F.col("name") != F.col("hub"))
    vertices = pairs.select("name").distinct()
    return vertices, links


def utility_service_components(lists: DataFrame) -> DataFrame:
    """Each provider name with its group's smallest name and the group's size."""
    ensure_checkpoint_dir(lists.sparkSession)
    vertices, links = provider_links(lists)
    labels = vertices.join(connected_components(links, "hub", "name").withColumnRenamed("node", "name"), "name", "left")
    labels = labels.select("name", F.coalesce("component", "name").alias("label"))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("ComponentSize"))
    return labels.join(sizes, "label").select(
        F.col("name").alias("ProviderName"), F.col("label").alias("ComponentId"), "ComponentSize"
    )

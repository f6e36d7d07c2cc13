"""Entity resolution for company name variants."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import alphanumeric_key, split_words
from vacantia.operators.companies import most_frequent_spelling, spelling_counts
from vacantia.operators.components import connected_components
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint, checkpoint_and_count

# A single shared word is not enough to match a longer name to the same company.
_MIN_SHARED_WORDS = 2


def company_entities(postings: DataFrame) -> DataFrame:
    """Map each company name to its entity's canonical name, spelling count and posting count.

    Two names are linked if their alphanumeric keys (a-z, 0-9) match, or if they differ by one
    leading or trailing word. Each connected component is an entity, and its most frequent name is
    canonical. Matching uses key equality rather than pairwise comparison.
    """
    names, name_count = checkpoint_and_count(
        spelling_counts(postings)
        .withColumn("words", split_words(F.lower("company")))
        .withColumn("node", _node_key(F.array_join("words", " ")))
    )
    components = connected_components(_added_word_edges(names, name_count))
    # A name with an empty alphanumeric key is its own entity unless its node has an edge.
    singleton_key = F.when(
        alphanumeric_key("company") == "", F.concat(F.lit("="), "company")
    )
    members = checkpoint(
        lookup_join(names, components, ["node"], name_count, "left").select(
            "company",
            "postings",
            F.coalesce("component", singleton_key, "node").alias("entity"),
        )
    )
    entities = members.groupBy("entity").agg(
        most_frequent_spelling().alias("entity_name"),
        F.count("*").alias("entity_spellings"),
        F.sum("postings").alias("entity_postings"),
    )
    # Most entities have a single name whose row already holds their totals, so need no lookup.
    multi_name_entities = entities.filter(F.col("entity_spellings") > 1)
    return lookup_join(
        members, multi_name_entities, ["entity"], name_count, "left"
    ).select(
        "company",
        "postings",
        F.coalesce("entity_name", "company").alias("entity_name"),
        F.coalesce("entity_spellings", F.lit(1)).alias("entity_spellings"),
        F.coalesce("entity_postings", "postings").alias("entity_postings"),
    )


def _node_key(name: Column) -> Column:
    """Build the node key. Names with the same alphanumeric key share a node and need no edges."""
    return F.coalesce(
        F.nullif(alphanumeric_key(name), F.lit("")), F.concat(F.lit("~"), name)
    )


def _added_word_edges(names: DataFrame, name_count: int) -> DataFrame:
    words = F.col("words")
    shortened = [
        F.array_join(F.slice(words, start, F.size(words) - 1), " ") for start in (1, 2)
    ]
    candidates = names.filter(F.size(words) > _MIN_SHARED_WORDS).select(
        "node", F.explode(F.array(*shortened)).alias("wording")
    )
    existing_names = names.select(F.array_join(words, " ").alias("wording")).distinct()
    return (
        lookup_join(candidates, existing_names, ["wording"], 2 * name_count)
        .select("node", _node_key(F.col("wording")).alias("shorter_node"))
        .filter(F.col("node") != F.col("shorter_node"))
    )

"""Demand for data, AI and governance roles, measured with a multilingual keyword list.

``terms`` has the columns ``term`` and ``concept``. See ``mentions`` for the matching rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.numbers import percent
from vacantia.functions.postings import company_key, is_truncated
from vacantia.functions.text import trim_space
from vacantia.functions.times import utc_period
from vacantia.operators.entities import company_entities
from vacantia.operators.mentions import with_mentions
from vacantia.operators.ordering import descending_by, running_totals
from vacantia.operators.shaping import count_by, grand_total
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint, checkpoint_and_count


def relevance_filter(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Keep rows whose title or description mentions a term; add ``concepts`` and ``in_title``."""
    text_cols = {"_in_title": "title", "_in_description": "description"}
    concepts = F.sort_array(F.array_union(*text_cols))
    return (
        with_mentions(postings, terms.select("term", "concept"), text_cols)
        .withColumns({"concepts": concepts, "in_title": F.size("_in_title") > 0})
        .filter(F.size("concepts") > 0)
        .drop(*text_cols)
    )


def term_prevalence(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Count rows matching each term in the title or category, and separately in the description.

    Most descriptions are truncated, so the description count is a lower bound. ``pct_truncated``
    reports the share of rows affected.
    """
    text_cols = {
        "in_title": "title",
        "in_label": "category_label",
        "in_description": "description",
    }
    matches = with_mentions(postings, terms.select("term", "term"), text_cols).select(
        F.array_union("in_title", "in_label").alias("in_primary"),
        "in_description",
        is_truncated().alias("is_truncated"),
    )
    term = F.col("term")
    counts = checkpoint(
        matches.withColumn(
            "term", _explode_with_total(F.array_union("in_primary", "in_description"))
        )
        .groupBy(term)
        .agg(
            F.count("*").alias("rows"),
            F.count_if("is_truncated").alias("truncated_rows"),
            F.count_if(F.array_contains("in_primary", term)).alias("primary_rows"),
            F.count_if(F.array_contains("in_description", term)).alias(
                "description_rows"
            ),
        )
    )
    overall = (
        counts.filter(term.isNull()).select(F.struct("rows", "truncated_rows")).scalar()
    )
    return (
        terms.select(term)
        .distinct()
        .join(counts, "term", "left")
        .fillna(0, ["primary_rows", "description_rows"])
        .withColumn("overall", overall)
        .select(
            term,
            "primary_rows",
            percent("primary_rows", "overall.rows").alias("pct_primary"),
            "description_rows",
            percent("description_rows", "overall.rows").alias("pct_description"),
            percent("overall.truncated_rows", "overall.rows").alias("pct_truncated"),
        )
    )


def concept_trend(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the share of postings whose title mentions each concept, by month and category."""
    group_keys = ["month_start", "search_category"]
    matches = with_mentions(
        postings, terms.select("term", "concept"), {"concepts": "title"}
    ).select(
        utc_period("extracted_at", "month").alias("month_start"),
        "search_category",
        "id",
        _explode_with_total(F.col("concepts")).alias("concept"),
    )
    counts = checkpoint(
        count_by(matches.distinct(), *group_keys, "concept", name="mentioning_postings")
    )
    # Safe to collect: concepts come from a curated list that does not grow with the postings.
    all_concepts = terms.agg(F.collect_set("concept")).scalar()
    return (
        counts.filter(F.isnull("concept"))
        .select(*group_keys, all_concepts.alias("concepts"), "mentioning_postings")
        .withColumnRenamed("mentioning_postings", "distinct_postings")
        .select(
            *group_keys, F.explode("concepts").alias("concept"), "distinct_postings"
        )
        .join(counts, [*group_keys, "concept"], "left")
        .fillna(0, ["mentioning_postings"])
        .withColumn(
            "pct_mentioning", percent("mentioning_postings", "distinct_postings")
        )
    )


def relevant_employer_ranking(
    postings: DataFrame, terms: DataFrame, labels: DataFrame, n: int = 20
) -> DataFrame:
    """Return the top ``n`` companies by number of postings with a term in the title.

    A company is excluded if any row in ``labels`` marks it as an intermediary.
    """
    key = company_key().alias("company_key")
    intermediaries = labels.filter("is_intermediary").select(key).distinct()
    with_company = postings.filter(company_key() != "")
    counts = (
        with_mentions(
            with_company, terms.select("term", "concept"), {"concepts": "title"}
        )
        .filter(F.size("concepts") > 0)
        .groupBy(key)
        .agg(F.count_distinct("id").alias("relevant_postings"))
        .join(intermediaries, "company_key", "anti")
    )
    top_employers = counts.orderBy(
        descending_by("relevant_postings", "company_key")
    ).limit(n)
    return top_employers.withColumn(
        "pct_of_relevant",
        percent("relevant_postings", grand_total(counts, "relevant_postings")),
    )


def resolved_employer_ranking(
    postings: DataFrame, terms: DataFrame, labels: DataFrame
) -> DataFrame:
    """Count postings with a term in the title for every entity in ``company_entities``.

    An entity is an intermediary if any of its name variants is labelled as one. Other entities are
    ranked if they have a relevant posting. Ties share a rank and leave a gap, as with SQL ``RANK``.
    """
    intermediaries = labels.filter("is_intermediary").select(
        company_key(), "is_intermediary"
    )
    intermediary_flags = intermediaries.toDF("key", "is_intermediary").distinct()
    # Names missing from this lookup are standalone entities and are not intermediaries.
    entity_lookup = checkpoint(
        company_entities(postings)
        .join(intermediary_flags, company_key() == F.col("key"), "left")
        .withColumn(
            "pooled_as", F.when(F.col("entity_spellings") > 1, F.col("entity_name"))
        )
        .filter(F.isnotnull("pooled_as") | F.col("is_intermediary"))
        .select("company", "pooled_as", "is_intermediary")
    )
    tagged = with_mentions(
        postings, terms.select("term", "concept"), {"concepts": "title"}
    )
    mentions, mention_count = checkpoint_and_count(
        tagged.filter(F.isnotnull("company"))
        .select("company", "id", F.explode_outer("concepts").alias("concept"))
        .transform(_dedupe_mentions, "company")
    )
    resolved = checkpoint(
        lookup_join(mentions, entity_lookup, ["company"], mention_count, "left")
    )
    entities, entity_count = checkpoint_and_count(
        _aggregate_by_entity(resolved).filter(trim_space("entity_name") != "")
    )
    relevant_count = F.col("relevant_postings")
    is_ranked = ~F.col("is_intermediary") & (relevant_count > 0)
    scored = entities.withColumn("score", F.when(is_ranked, relevant_count))
    return lookup_join(
        scored,
        _rank_distinct_scores(scored, entity_count),
        ["score"],
        entity_count,
        "left",
    ).drop("score")


def _dedupe_mentions(mentions: DataFrame, key: str, *extras: Column) -> DataFrame:
    """Deduplicate by key, id and ``concept``, keeping a single row for ids with no concept.

    The id is set to null on all but its first row, so a plain count gives the distinct id count.
    """
    return (
        mentions.groupBy(key, "id")
        .agg(F.collect_set("concept").alias("concepts"), *extras)
        .select("*", F.posexplode_outer("concepts").alias("position", "concept"))
        .withColumn("id", F.when(F.coalesce("position", F.lit(0)) == 0, F.col("id")))
        .drop("concepts", "position")
    )


def _aggregate_by_entity(resolved: DataFrame) -> DataFrame:
    """Aggregate mentions across name variants into one row per entity.

    Duplicate ids only arise where variants are merged, so other ids skip the deduplication shuffle.
    """
    is_merged = F.isnotnull("pooled_as")
    any_intermediary = F.max("is_intermediary").alias("is_intermediary")
    deduped = _dedupe_mentions(
        resolved.filter(is_merged), "pooled_as", any_intermediary
    )
    return (
        resolved.filter(~is_merged)
        .unionByName(deduped, allowMissingColumns=True)
        .groupBy(F.coalesce("pooled_as", "company").alias("entity_name"))
        .agg(
            F.count("id").alias("distinct_postings"),
            F.count(F.nvl2("concept", "id", F.lit(None))).alias("relevant_postings"),
            F.sort_array(F.collect_set("concept")).alias("concepts"),
            (F.count("is_intermediary") > 0).alias("is_intermediary"),
        )
    )


def _rank_distinct_scores(scored: DataFrame, max_rows: int) -> DataFrame:
    """Rank distinct scores rather than individual employers, since most employers tie."""
    score_counts = count_by(
        scored.filter(F.isnotnull("score")), "score", name="employers"
    )
    amounts = {
        "employers": F.col("employers"),
        "scores": F.col("employers") * F.col("score"),
    }
    with_sort_key = score_counts.withColumn("order", -F.col("score"))
    cumulative = running_totals(with_sort_key, [], ["order"], amounts, max_rows)
    return cumulative.select(
        "score",
        (F.col("employers_before") + 1).alias("employer_rank"),
        percent("score", "scores_total").alias("pct_of_relevant"),
    )


def _explode_with_total(labels: Column) -> Column:
    """Explode ``labels`` with an extra null label, so the same pass also yields the denominator."""
    return F.explode(F.array_append(labels, F.lit(None).cast("string")))

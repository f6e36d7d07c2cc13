"""Case- and accent-insensitive matching of vocabulary terms in text.

A text mentions a term if, after case and accent folding of both, it contains the term with no
letter or digit directly before or after. Overlapping terms are all matched.
"""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Mapping
from functools import cache
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vacantia.functions.text import fold, trim_space
from vacantia.operators.shaping import nested_literal, make_struct, explode_structs
from vacantia.operators.skew import lookup_join
from vacantia.scratch import checkpoint_and_count

# Vocabularies up to this size are compiled into one regex. Larger ones are matched with a join.
MAX_COMPILED_ENTRIES = 2000

# Salt buckets per word. Common words occur in nearly every text and would otherwise skew the join.
_SALTS = 64

_WORD = r"[\p{L}\p{Nd}]"
_NOT_WORD = r"\P{javaLetterOrDigit}"

# Matches text containing only Latin-1, punctuation, currency signs and emoji.
_COMMON_CHARS_PATTERN = r"\A[\x00-\xff\u2010-\u20bf\x{1f300}-\x{1faff}]*+\z"


def with_mentions(
    df: DataFrame,
    vocabulary: DataFrame,
    texts: Mapping[str, Column | str],
    max_compiled: int = MAX_COMPILED_ENTRIES,
) -> DataFrame:
    """Add a column per entry of ``texts`` with the sorted, distinct labels of the matched terms.

    ``vocabulary`` has two string columns, a term and its label. Blank terms never match, and null
    text yields an empty array.
    """
    entries = (
        vocabulary.toDF("term", "label")
        .withColumn("term", fold("term"))
        .filter(trim_space("term") != "")
    )
    non_null_texts = {name: F.coalesce(text, F.lit("")) for name, text in texts.items()}
    collected_entries = entries.take(max_compiled + 1)
    if len(collected_entries) <= max_compiled:
        return _match_by_pattern(df, collected_entries, non_null_texts)
    for name, text in non_null_texts.items():
        df = _match_by_join(df, entries, name, fold(text))
    return df


def _match_by_pattern(
    df: DataFrame, entries: list[tuple[str, str]], texts: Mapping[str, Column]
) -> DataFrame:
    """Match terms with a single regex scan of each text, without a shuffle."""
    labels = defaultdict(set)
    for term, label in entries:
        labels[term].add(label)
    # The regex captures only the longest term at each position, so add its prefix terms' labels.
    implied_labels = {
        term: sorted(
            {
                label
                for prefix in _boundary_prefixes(term)
                for label in labels.get(prefix, ())
            }
        )
        for term in labels
    }
    label_map = nested_literal(implied_labels, "map<string, array<string>>")
    pattern = F.lit(f"{_NOT_WORD}(?=({_build_alternation(sorted(labels))})(?!{_WORD}))")

    def extract_matches(text: Column) -> Column:
        # Folding costs more than matching, so the regex handles common accents itself.
        search_text = F.when(text.rlike(_COMMON_CHARS_PATTERN), text).otherwise(
            fold(text)
        )
        return F.regexp_extract_all(F.concat(F.lit(" "), search_text), pattern)

    def lookup_labels(column: str) -> Column:
        all_labels = F.flatten(
            F.transform(column, lambda match: label_map[fold(match)])
        )
        return F.when(
            F.size(column) > 0, F.sort_array(F.array_distinct(all_labels))
        ).otherwise(F.array())

    # Passing through a generator stops Spark from re-evaluating the regex in a downstream filter.
    matches = make_struct(
        **{name: extract_matches(text) for name, text in texts.items()}
    )
    return explode_structs(df, [matches], keep=["*"]).withColumns(
        {n: lookup_labels(n) for n in texts}
    )


def _boundary_prefixes(term: str) -> list[str]:
    """Return the term and each of its prefixes that is not followed by a letter or digit."""
    ends = [
        i for i, char in enumerate(term) if not (char.isalpha() or char.isdecimal())
    ]
    return [term, *(term[:end] for end in ends)]


def _build_alternation(terms: list[str]) -> str:
    """Build a longest-first regex alternation of sorted terms, with one branch per initial."""
    if not terms:
        return "(?!)"
    branches = []
    for initial, group in groupby(terms, key=lambda term: term[0]):
        suffixes = sorted((term[1:] for term in group), key=len, reverse=True)
        suffix_patterns = (
            "".join(map(_folded_char_class, suffix)) for suffix in suffixes
        )
        branches.append(f"{_folded_char_class(initial)}(?:{'|'.join(suffix_patterns)})")
    initials = "".join(sorted({term[0] for term in terms}))
    return f"(?={_folded_char_class(initials)})(?:{'|'.join(branches)})"


@cache
def _folded_char_class(folded: str) -> str:
    """Build a regex class of the folded characters and the Latin-1 characters that fold to them."""
    latin_1 = map(chr, range(256))
    variants = {
        char
        for char in latin_1
        if unicodedata.normalize("NFD", char.lower())[0] in folded
    }
    return f"[{re.escape(''.join(sorted(variants.union(folded))))}]"


def _match_by_join(
    df: DataFrame, entries: DataFrame, name: str, text: Column
) -> DataFrame:
    """Join distinct texts to candidate terms on each term's longest word, then verify the match."""
    longest_word = F.array_max(
        F.transform(
            _tokenise("term"), lambda word: F.struct(F.length(word), word.alias("word"))
        )
    )["word"]
    terms = entries.select(
        longest_word.alias("word"), _mark_boundaries("term").alias("needle"), "label"
    )
    terms = terms.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    keyed_df, row_count = checkpoint_and_count(df.withColumn("_text", text))
    labels_by_text = (
        keyed_df.select("_text")
        .distinct()
        .withColumn("salt", F.pmod(F.hash("_text"), F.lit(_SALTS)))
        .withColumn("word", F.explode(F.array_distinct(_tokenise("_text"))))
        .join(terms, ["word", "salt"])
        .filter(_mark_boundaries("_text").contains(F.col("needle")))
        .groupBy("_text")
        .agg(F.sort_array(F.collect_set("label")).alias(name))
    )
    labelled_df = lookup_join(keyed_df, labels_by_text, ["_text"], row_count, "left")
    return labelled_df.withColumn(name, F.coalesce(name, F.array())).drop("_text")


def _tokenise(column: str) -> Column:
    # Append an empty token as the join key for terms with no letters or digits.
    return F.array_append(F.regexp_extract_all(column, F.lit(f"{_WORD}+"), 0), "")


def _mark_boundaries(column: str) -> Column:
    """Mark where a term may start (S) and end (E). Folded text is lowercase, so neither collides."""
    return F.concat(F.lit("S"), F.regexp_replace(column, _NOT_WORD, "E$0S"), F.lit("E"))

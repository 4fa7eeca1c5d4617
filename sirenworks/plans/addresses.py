"""Addresses that are probably one place spelled in several ways."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sirenworks.functions.text import normal_form
from sirenworks.operators.joins import broadcast_if_small
from sirenworks.plans.sql_fragments import normal
from sirenworks.session import stage
from sirenworks.sources.tables import on_calls


def _each_letter(text: Column, make) -> Column:
    """An array of ``make(i)`` for each character position of a text, empty for an empty text."""
    return F.when(F.length(text) > 0, F.transform(F.sequence(F.lit(1), F.length(text)), make)).otherwise(F.array().cast("array<string>"))


def _with_letters_left_out(text: Column, most: int) -> Column:
    """The text and all texts made by leaving out up to ``most`` of its characters."""
    found = F.array(text)
    for _ in range(most):
        shorter = F.transform(
            found, lambda t: _each_letter(t, lambda i: F.concat(F.left(t, i - 1), F.substring(t, i + 1, F.length(t))))
        )
        found = F.array_union(found, F.flatten(shorter))
    return found


def signature_keys(names: DataFrame, name: str, max_edits: int) -> DataFrame:
    """(name, key) such that any two names within ``max_edits`` edits share a key.

    An edit changes at most two of a text's letter pairs. So of two close texts, the rarest pair that
    both hold is among the first 2 * max_edits + 1 of each, rarest first. Texts without a common
    pair are close only if they are so short that leaving out letters makes them equal.
    """
    pairs = F.array_distinct(_each_letter(F.col(name), lambda i: F.substring(name, i, 2)))
    held = names.select(name, F.explode(pairs).alias("key")).where(F.length("key") == 2)
    rarity = held.groupBy("key").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.slice(F.array_sort(F.collect_list(F.struct("n", "key"))), 1, 2 * max_edits + 1)
    prefixes = held.join(broadcast_if_small(rarity), "key").groupBy(name).agg(rarest.alias("first"))
    short = names.where(F.length(name) <= 2 * max_edits + 1)
    left_out = short.select(name, F.explode(_with_letters_left_out(F.col(name), max_edits)).alias("key"))
    return prefixes.select(name, F.explode("first.key").alias("key")).unionByName(
        left_out.withColumn("key", F.concat(F.lit("short "), "key"))
    )


def similar_address_pairs(calls: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of addresses that differ by at most ``max_edits`` characters, with the calls of each.

    White space and case don't count. House and unit numbers tell places apart, so both addresses
    must have the same digits. Only addresses that share a rare pair of letters, their digits and
    nearly their length are compared.
    """
    named = calls.select(normal_form("address").alias("address"), "call_number").where("address IS NOT NULL")
    known = stage(named.groupBy("address").agg(F.count_distinct("call_number").alias("n_calls")))
    keys = stage(
        signature_keys(known, "address", max_edits).select(
            "address", "key", F.regexp_replace("address", "[^0-9]", "").alias("digits"), F.length("address").alias("size")
        )
    )
    longer = keys.select(
        F.col("address").alias("other"), "key", "digits",
        F.explode(F.sequence(F.col("size") - max_edits, F.col("size"))).alias("size"), F.col("size").alias("own_size"),
    )
    edits = F.levenshtein("address", "other", max_edits)
    # Of two addresses of equal length, each meets the other once.
    ordered = (F.col("size") < F.col("own_size")) | (F.col("address") < F.col("other"))
    close = keys.join(longer, ["key", "digits", "size"]).where(ordered & (edits >= 0))
    pairs = close.select(
        F.least("address", "other").alias("address_a"), F.greatest("address", "other").alias("address_b"), edits.alias("edits")
    ).distinct()

    def calls_of(side: str) -> DataFrame:
        return known.select(F.col("address").alias(f"address_{side}"), F.col("n_calls").alias(f"n_calls_{side}"))

    found = pairs.join(calls_of("a"), "address_a").join(calls_of("b"), "address_b")
    return found.select("address_a", "address_b", "edits", "n_calls_a", "n_calls_b")


SIMILAR_ADDRESS_PAIRS_SQL = f"""
WITH k AS (
  SELECT a, regexp_replace(a, '[^0-9]', '', 'g') AS digits, count(DISTINCT call_number) AS n
  FROM (SELECT {normal("address")} AS a, call_number FROM fire_calls WHERE address IS NOT NULL) f GROUP BY a)
SELECT x.a AS address_a, y.a AS address_b, levenshtein(x.a, y.a) AS edits, x.n AS n_calls_a, y.n AS n_calls_b
FROM k x JOIN k y ON x.digits = y.digits AND x.a < y.a AND abs(length(x.a) - length(y.a)) <= 2
WHERE levenshtein(x.a, y.a) <= 2
"""

run_similar_address_pairs = on_calls(similar_address_pairs)

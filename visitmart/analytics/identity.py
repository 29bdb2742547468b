"""Identity resolution for consumer IDs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, concat, explode, expr, lit, when, xxhash64

from visitmart.functions.text import (
    OPT_OUT_DEVICE,
    normalize_email,
    normalize_alphanumeric,
    plain_street,
)
from visitmart.operators.components import assign_clusters, build_star_edges
from visitmart.operators.pairs import many_to_many_join
from visitmart.operators.skew import salted_join
from visitmart.sources.scratch import materialize


def identity_clusters(consumers: DataFrame, web_activity: DataFrame) -> DataFrame:
    """Return each consumer ID with the minimum ID and size of its connected component.

    IDs are linked by a shared email or device, directly or transitively. The opt-out device ID
    and empty values do not create links.
    """
    device_id = col("device_id")
    emails = consumers.select("agrid20", lit("email"), normalize_email(col("email")))
    devices = web_activity.select(
        "agrid20", lit("device"), when(~device_id.isin("", OPT_OUT_DEVICE), device_id)
    )
    identifiers = (
        emails.union(devices)
        .toDF("agrid20", "kind", "value")
        .where("agrid20 IS NOT NULL")
    )
    identifiers = materialize(identifiers.distinct())
    edges = build_star_edges(
        identifiers.where("value IS NOT NULL"), "agrid20", ["kind", "value"]
    )
    return assign_clusters(identifiers.select("agrid20").distinct(), edges, "agrid20")


def match_consumers(consumers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Map each consumer ID to a ``person_id`` (minimum matched ID) and ``ids`` (cluster size).

    Case, accents, punctuation and street abbreviations are ignored. Two IDs match if

    * they share an email, household or address, and their full names are within an edit
      distance of 1; or
    * they share a full name and postal code, and their emails or streets are within that distance.

    Each of an ID's names is combined with every address in its history. A shared email or address
    alone is not a match, since relatives share those too. Strings within one edit have a blocking
    key in common, so grouping by those keys finds every match without pairwise comparison. This
    takes two keys per character, regardless of how many IDs share an address.
    """
    # Near-duplicates are rare, so prefilter with cheap keys before generating all single-edit keys.
    candidates = _filter_shared_keys(
        materialize(_build_match_records(consumers, addresses)), _half_spelling_keys()
    ).drop("key")
    match_keys = materialize(
        _filter_shared_keys(materialize(candidates.distinct()), _single_edit_keys())
    )
    edges = build_star_edges(match_keys, "agrid20", ["anchor", "key"])
    consumer_ids = consumers.select("agrid20").dropna().distinct()
    return assign_clusters(consumer_ids, edges, "agrid20").toDF(
        "agrid20", "person_id", "ids"
    )


def _build_match_records(consumers: DataFrame, addresses: DataFrame) -> DataFrame:
    """Build records of ``agrid20``, an exact-match ``anchor`` and a fuzzy-match ``spelling``."""
    first_name, last_name = (
        normalize_alphanumeric(col(c)) for c in ("first_name", "last_name")
    )
    clean_consumers = consumers.select(
        "agrid20",
        concat(first_name, lit(" "), last_name).alias("name"),
        normalize_email(col("email")).alias("email"),
        expr("nullif(trim(agrid15), '') AS household"),
    ).dropna(subset=["agrid20", "name"])
    clean_addresses = addresses.select(
        "agrid20",
        expr("nullif(ltrim('0', trim(zip)), '') AS zip"),
        plain_street(col("street_address")).alias("street"),
    ).dropna(subset=["agrid20", "zip"])
    clean_consumers, clean_addresses = materialize(
        clean_consumers.distinct()
    ), materialize(clean_addresses.distinct())
    consumer_records = clean_consumers.selectExpr(
        "agrid20",
        "stack(2, 'email|' || email, name, 'household|' || household, name) AS (anchor, spelling)",
    )
    # A shared ID has many names and addresses. Limit join fan-out to names similar to another ID's
    # and postal codes shared with another ID, then distribute the remaining product across tasks.
    empty_anchor = lit("").alias("anchor")
    names = clean_consumers.select(
        "agrid20", "name", "email", empty_anchor, col("name").alias("spelling")
    )
    names = _filter_shared_keys(names, _single_edit_keys()).select(
        "agrid20", "name", "email"
    )
    clean_addresses = _filter_shared_keys(clean_addresses, array(xxhash64("zip"))).drop(
        "key"
    )
    name_address_pairs = many_to_many_join(
        *(materialize(df.distinct()) for df in (names, clean_addresses)), ["agrid20"]
    )
    address_records = name_address_pairs.selectExpr(
        "agrid20",
        """stack(3,
            'home|' || zip || '|' || street, name,
            'name and email|' || zip || '|' || name, email,
            'name and street|' || zip || '|' || name, street
        )""",
    )
    return consumer_records.union(address_records).dropna().distinct()


def _filter_shared_keys(records: DataFrame, keys: Column) -> DataFrame:
    """Explode ``records`` on ``keys`` and keep rows whose key is shared by multiple IDs."""
    exploded = records.withColumn("key", explode(keys))
    id_hash = xxhash64("agrid20")
    key_flags = exploded.groupBy("key").agg(
        (F.min(id_hash) < F.max(id_hash)).alias("shared")
    )
    return salted_join(
        exploded, materialize(key_flags.where("shared")), "key", "left_semi"
    )


def _half_spelling_keys() -> Column:
    """Hash ``anchor`` with each half of ``spelling``; a single edit leaves one half unchanged."""
    hash_exprs = (
        f"xxhash64(anchor, '{side}', {side}(spelling, int((length(spelling) - {offset}) / 2)))"
        for side in ("left", "right")
        for offset in (0, 1)
    )
    return expr(f"array_distinct(array({', '.join(hash_exprs)}))")


def _single_edit_keys() -> Column:
    """Hash ``anchor`` with ``spelling`` split at each position, dropping zero or one character.

    Two strings share a key if and only if they are within one insertion, deletion or substitution.
    """
    hash_exprs = (
        f"xxhash64(anchor, left(spelling, i), substr(spelling, i + {offset}))"
        for offset in (1, 2)
    )
    return expr(
        f"flatten(transform(sequence(0, length(spelling)), i -> array({', '.join(hash_exprs)})))"
    )

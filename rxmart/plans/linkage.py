"""Find prescribers who are registered under several ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxmart.operators.groups import linked_groups


def _segment(length: str, number: str, parts: int) -> tuple[str, str]:
    """SQL for the first character (from 1) and the size of one of ``parts`` even segments of a text."""
    first = f"({number} * {length}) div {parts}"
    return f"{first} + 1", f"(({number} + 1) * {length}) div {parts} - {first}"


def sought_segments(entries: DataFrame, edits: int) -> DataFrame:
    """Every segment that a text within ``edits`` edits of an entry, and no longer than it, can share with the entry.

    A text cut into one more segment than there are edits keeps at least one segment
    whole. One of these has at most as many edits before it as segments, and after it too,
    which bounds how far it moved: with two edits, twelve segments an entry are enough.
    """
    start, size = _segment("n", "i", edits + 1)
    longer = "length(description) - n"
    places = f"""array_distinct(flatten(flatten(transform(sequence(greatest(length(description) - {edits}, 0), length(description)), n ->
        transform(sequence(0, {edits}), i -> transform(
            filter(sequence(greatest(-i, {longer} + i - {edits}), least(i, {longer} + {edits} - i)),
                   d -> {start} + d >= 1 and {start} + d + {size} - 1 <= length(description)),
            d -> struct(n as size, i, substring(description, int({start} + d), int({size})) as segment)))))))"""
    return entries.selectExpr("block", "id a", "description", f"inline({places})")


def similar_descriptions(entries: DataFrame, edits: int) -> DataFrame:
    """Pairs ``a``, ``b`` of ids whose ``description`` differs by at most ``edits`` edits within the same ``block``.

    ``entries`` has one row per ``block`` and ``description``. They are joined on segments of the
    shorter text (see :func:`sought_segments`), and only pairs that share one are compared; no pair
    within the limit is missed.
    """
    start, size = _segment("length(description)", "i", edits + 1)
    known = entries.selectExpr("block", "id b", "description other", f"inline(transform(sequence(0, {edits}), "
                               f"i -> struct(length(description) as size, i, substring(description, int({start}), int({size})) as segment)))")
    near = F.levenshtein("description", "other", edits).between(0, edits)
    return sought_segments(entries, edits).join(known, ["block", "size", "i", "segment"]).where(
        (F.col("a") != F.col("b")) & near).select("a", "b").distinct()


def same_prescriber_ids(entries: DataFrame, edits: int = 2) -> DataFrame:
    """The person behind every prescriber id: ``person_id`` (the smallest of the person's ids) and ``id_count``.

    ``entries`` has one row per ``prescriber_id`` with names, ``address_1`` and ``zip_code``. Two are
    one person when their ZIP is equal and first name, last name and address
    differ by at most ``edits`` characters together, also through further entries.
    """
    described = entries.select("prescriber_id", F.col("zip_code").alias("block"), F.upper(F.concat_ws(" ", *(
        F.coalesce(c, F.lit("")) for c in ("first_name", "last_name", "address_1")))).alias("description"))
    # Equal descriptions are one entry, however many ids share them.
    distinct = described.groupBy("block", "description").agg(F.min("prescriber_id").alias("id"))
    groups = linked_groups(similar_descriptions(distinct, edits))
    persons = distinct.join(groups, "id", "left").select("block", "description", F.coalesce("group", "id").alias("person_id"))
    found = described.join(persons, [described.block.eqNullSafe(persons.block), described.description == persons.description]).select(
        "prescriber_id", "person_id")
    return found.join(found.groupBy("person_id").agg(F.count("*").alias("id_count")), "person_id").select(
        "prescriber_id", "person_id", "id_count")

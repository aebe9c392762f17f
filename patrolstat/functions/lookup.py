"""Lookup expressions: map literals and ordered pattern chains."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from patrolstat import presets
from patrolstat.functions.text import clean_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_lookup(c, mapping: dict, default=None) -> Column:
    """Exact lookup in a literal map; NULL keys and misses give `default`."""
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    key = _col(c)
    hit = F.when(key.isNotNull(), F.try_element_at(m, key))
    return hit if default is None else F.coalesce(hit, F.lit(default))


def first_match(text: Column, rules, no_match, null_value) -> Column:
    """The label of the first pattern that matches somewhere in `text`."""
    expr = F.when(text.isNull(), F.lit(null_value))
    for pattern, label in rules:
        expr = expr.when(text.rlike(pattern), F.lit(label))
    return expr.otherwise(F.lit(no_match))


def location_category_expr(c="location_description",
                           rules=presets.LOCATION_CATEGORY_RULES) -> Column:
    """Canonical category of a location description; NULL is UNKNOWN, no match OTHER."""
    return first_match(F.lower(_col(c)), rules, "OTHER", "UNKNOWN")


def location_group_expr(c="location_description", preset: str = "library") -> Column:
    """Location group. `library`: trimmed, upper-cased lookup in the 32-entry map;
    `script`: exact lookup in the 28-entry map. Misses and NULL are 'Other'."""
    if preset == "library":
        return map_lookup(F.upper(clean_text(c)), presets.LOCATION_GROUP_LIBRARY, "Other")
    if preset == "script":
        return map_lookup(_col(c), presets.LOCATION_GROUP_SCRIPT, "Other")
    raise ValueError(f"unknown location group preset {preset!r}")


def severity_tier_expr(c="primary_type", mapping=presets.SEVERITY_TIER,
                       default=presets.SEVERITY_TIER_DEFAULT) -> Column:
    return map_lookup(c, mapping, default).cast("int")


def severity_rank_expr(c="fbi_code", mapping=presets.SEVERITY_RANK,
                       default=presets.SEVERITY_RANK_DEFAULT) -> Column:
    return map_lookup(c, mapping, default).cast("int")


def code_mismatch_expr(iucr="iucr", primary_type="primary_type") -> Column:
    """An offence code starting with 9 under a homicide type; NULLs are false."""
    code = clean_text(iucr)
    typ = F.upper(clean_text(primary_type))
    return F.coalesce(code.startswith("9") & (typ == "HOMICIDE"), F.lit(False))
